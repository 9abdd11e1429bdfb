"""Entry point for running the package with ``python -m`` or ``spark-submit``."""

from nightledger.cli import main

main()
