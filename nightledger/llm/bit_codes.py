"""Maximum inner product search with one-bit quantization (Gao and Long, SIGMOD 2024).

Each vector is normalized, randomly rotated into ``code_bits`` dimensions and quantized to its sign bits. Two scalars
per vector convert the dot product of those signs and a rotated query into an unbiased inner product estimate with an
error bound. A vector is rescored exactly only if its upper bound could place it in the top ``k``.

Queries and codes are compared in a blocked cross join. A task holds one block of each and returns ``k`` rows per
query for that pair, so there is no task skew even if a third of all vectors are identical.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.operators.ranking import top_k_per_group
from nightledger.sources.scratch import materialize

MIN_CODE_BITS = 256
CONFIDENCE = 3.0
BLOCK_VALUES = 1 << 22
SEED = 42

_ESTIMATES_PER_BATCH = 1 << 22
_ROWS_PER_BATCH = 1 << 12
_MAX_TASKS = 1 << 17


def build_index(
    vectors: DataFrame, min_code_bits: int = MIN_CODE_BITS, seed: int = SEED
) -> DataFrame:
    """Quantize the valid ``vec_id, embedding`` rows, adding a ``code``, ``scale`` and standard ``error`` to each.

    A code has one bit per dimension, with a minimum of ``min_code_bits``. A row is dropped as invalid if its id is
    null, or if its vector is null, empty, all zeros or contains a null or non-finite component.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotations = {}
        for batch in batches:
            for dimension in pc.unique(batch["dimension"]).to_pylist():
                if dimension not in rotations:
                    rotations[dimension] = _random_rotation(
                        dimension,
                        8 * math.ceil(max(dimension, min_code_bits) / 8),
                        seed,
                    )
                dimension_batch = batch.filter(pc.equal(batch["dimension"], dimension))
                for offset in range(0, len(dimension_batch), _ROWS_PER_BATCH):
                    yield _quantize_batch(
                        dimension_batch.slice(offset, _ROWS_PER_BATCH),
                        rotations[dimension],
                    )

    valid_df = _filter_valid_vectors(vectors).withColumn("seed", F.lit(seed))
    return valid_df.mapInArrow(
        encode_batches,
        f"{valid_df.schema.toDDL()}, code binary, scale double, error double",
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    confidence: float = CONFIDENCE,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each valid query's ``k`` nearest neighbours in a materialized index: ``query_id, rank, vec_id, score``.

    ``score`` is the exact inner product in double precision, and ties are broken by the smaller id. A true neighbour
    is missed only if it is underestimated by more than ``confidence`` standard errors. Each block holds about
    ``block_values`` components, counting at least 64 per vector.

    A query never matches a row with the same id or a different dimension. Queries are deduplicated, while duplicate
    index rows are ranked separately. If there are fewer than ``k`` candidates, all are returned. If either input is
    empty, the result is empty. Other columns are not read.
    """
    valid_queries = materialize(_filter_valid_vectors(queries).distinct(), "queries")
    num_index_blocks = _compute_num_blocks(index, block_values)
    num_query_blocks = _compute_num_blocks(valid_queries, block_values)
    num_query_blocks = max(
        num_query_blocks,
        index.sparkSession.sparkContext.defaultParallelism // num_index_blocks,
    )
    group_keys = ["dimension", "index_block", "query_block"]

    def replicate_blocks(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_other_blocks: int,
    ) -> DataFrame:
        blocked_df = df.withColumn(
            block_col, F.pmod(F.hash("vec_id"), F.lit(num_blocks))
        )
        replicated_df = blocked_df.withColumn(
            other_block_col,
            F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))),
        )
        return replicated_df.repartition(
            min(2 * num_blocks * num_other_blocks, _MAX_TASKS), *group_keys
        )

    def search_block_pair(index_block: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        results += (
            _search_block(index_block, query_block, k, confidence)
            if len(index_block) and len(query_block)
            else []
        )
        return pa.table(
            list(map(np.concat, zip(*results))), ["query_id", "vec_id", "score"]
        )

    candidates = (
        replicate_blocks(
            index, "index_block", num_index_blocks, "query_block", num_query_blocks
        )
        .groupBy(*group_keys)
        .cogroup(
            replicate_blocks(
                valid_queries,
                "query_block",
                num_query_blocks,
                "index_block",
                num_index_blocks,
            ).groupBy(*group_keys)
        )
        .applyInArrow(search_block_pair, "query_id long, vec_id long, score double")
    )
    top_k_df = top_k_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, position="rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Index all valid vectors with :func:`build_index`, then run the queries with :func:`search_index`."""
    return search_index(materialize(build_index(vectors), "bit-codes"), queries, k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    all_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return vectors.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.size("embedding").alias("dimension"),
    ).filter(
        F.col("vec_id").isNotNull()
        & all_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _compute_num_blocks(df: DataFrame, block_values: int) -> int:
    total_values = df.agg(F.sum(F.greatest("dimension", F.lit(64)))).first()[0]
    return math.ceil((total_values or 1) / block_values)


def _random_rotation(dimension: int, code_bits: int, seed: int) -> np.ndarray:
    """Return a matrix with orthonormal rows that maps a vector to a uniformly random direction in code space."""
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((code_bits, dimension))
    )
    return (q * np.sign(np.diag(r))).T


def _to_embedding_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(batch["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )


def _quantize_batch(batch: pa.RecordBatch, rotation: np.ndarray) -> pa.RecordBatch:
    vectors = _to_embedding_matrix(batch)
    code_bits = rotation.shape[1]
    norms = np.hypot.reduce(vectors, axis=1, initial=0)
    directions = (vectors / norms[:, None]) @ rotation
    # Cosine similarity between each direction and its sign vector, typically about 0.8.
    cosine = np.abs(directions).sum(axis=1) / math.sqrt(code_bits)
    error = norms * np.sqrt(np.maximum(1 - cosine**2, 0) / (code_bits - 1)) / cosine
    codes = pa.array(map(bytes, np.packbits(directions > 0, axis=1)), pa.binary())
    scale = norms / cosine / math.sqrt(code_bits)
    return pa.record_batch(
        [*batch.columns, codes, scale, error],
        [*batch.column_names, "code", "scale", "error"],
    )


def _search_block(
    index: pa.Table, queries: pa.Table, k: int, confidence: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each query's id with the ids and scores of its ``k`` nearest neighbours in the block.

    The top ``k`` estimates are rescored first. The lowest of those exact scores is the threshold that any other
    vector's upper bound must reach to be rescored.
    """
    index = index.sort_by("vec_id")
    ids, scales, errors = (
        index[name].to_numpy() for name in ("vec_id", "scale", "error")
    )
    codes = np.frombuffer(b"".join(index["code"].to_pylist()), np.uint8).reshape(
        len(index), -1
    )
    vectors = _to_embedding_matrix(index)
    rotation = _random_rotation(
        vectors.shape[1], 8 * codes.shape[1], index["seed"][0].as_py()
    )

    for batch in queries.combine_chunks().to_batches(
        max(_ESTIMATES_PER_BATCH // len(index), 1)
    ):
        query_vectors = _to_embedding_matrix(batch)
        norms = np.hypot.reduce(query_vectors, axis=1, initial=0)
        products = _sign_dot_products(
            (query_vectors / norms[:, None]) @ rotation, codes
        )
        for query_id, query, norm, product in zip(
            batch["vec_id"].to_numpy(), query_vectors, norms, products
        ):
            candidates = np.flatnonzero(ids != query_id)
            if len(candidates) > k:
                estimates = (product * scales)[candidates]
                approx_top_k = np.argpartition(estimates, -k)[-k:]
                threshold = (vectors[candidates[approx_top_k]] @ query).min()
                rescore_mask = (
                    norm * (estimates + confidence * errors[candidates]) >= threshold
                )
                rescore_mask[approx_top_k] = True
                candidates = candidates[rescore_mask]
            scores = (vectors[candidates] * query).sum(axis=1)
            top_k = np.argsort(-scores, stable=True)[:k]
            yield np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k]


def _sign_dot_products(directions: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return the dot product of each direction with each code's signs, unpacking a few thousand codes at a time."""
    directions_f32 = directions.astype(np.float32)
    batches = np.split(codes, range(_ROWS_PER_BATCH, len(codes), _ROWS_PER_BATCH))
    return np.hstack(
        [
            directions_f32 @ (2 * np.unpackbits(batch, axis=1).astype(np.float32) - 1).T
            for batch in batches
        ]
    )
