"""Maximum inner product search using one vantage-point tree per shard.

Each vector is assigned to the *cell* of its nearest pivot. Cells are hash-partitioned into shards according to
their size, which spreads large clusters and heavily duplicated vectors across tasks. A query first searches one
shard of its nearest cell, uses the results to prune cells with the same triangle inequality that prunes the trees,
and then searches the remaining cells. A shard that receives many queries is replicated for each block of queries.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    col,
    desc,
    exists,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    size,
    sqrt,
    when,
    xxhash64,
)

from backshop.llm.hashing import bounds_of
from backshop.llm.tasks import TEXT_DEFAULTS
from backshop.llm.vantage_tree import (
    Search,
    Tree,
    build_tree,
    distance,
    can_prune,
    project_to_equator,
    project_to_sphere,
)
from backshop.plans.lineage import materialize, scratch_table
from backshop.plans.session import apply_defaults, broadcast_if_small

# Pivots are broadcast, so cap their total number of elements.
_MAX_PIVOT_VALUES = 2**21
_BATCH_ROWS = 256

_TREE_SCHEMA = (
    "cell int, part int, ids binary, vectors binary, vantages binary, shells binary"
)
_RESULT_SCHEMA = "query_id bigint, id bigint, score double"
_TASK_KEY = ["cell", "part", "block"]


@dataclass(frozen=True)
class VectorIndex:
    """A sharded index: stored `trees` by cell and part, plus each cell's pivot, radius and shard count (`parts`)."""

    trees: DataFrame
    cells: DataFrame
    pivots: np.ndarray
    radii: np.ndarray
    max_norm: float
    shard_rows: int

    @property
    def dimensions(self) -> int:
        """The maximum dimensionality of the indexed vectors."""
        return self.pivots.shape[1] - 1


def build_index(
    df: DataFrame,
    shard_values: int = 2**19,
    key: str = "vec_id",
    vector: str = "embedding",
) -> VectorIndex:
    """Index valid vectors by integer key, in shards of up to roughly `shard_values` elements.

    Rows are skipped if the key is null, or the vector is null, empty, all zeros or contains a null or non-finite
    value. Duplicate keys keep the lexicographically smallest vector. Shorter vectors are zero-padded, other
    columns are ignored, and empty input gives an empty index. Pivots are sampled from the vectors, about one
    per `shard_values` elements, up to 16 MB in total.
    """
    apply_defaults(df.sparkSession, TEXT_DEFAULTS)
    valid_df = _select_valid_vectors(df, key, vector)
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    count, dimensions, max_norm = (
        valid_df.agg(F.count("*"), F.max(size("vector")), F.max(norm)).fillna(1).first()
    )
    shard_rows = max(1, shard_values // dimensions)
    num_pivots = min(-(-count // shard_rows), 1 + _MAX_PIVOT_VALUES // dimensions)
    sample_df = valid_df.where(
        pmod(xxhash64("id"), lit(1 + count // (4 * num_pivots + 64))) == 0
    )
    sample_df = (
        (valid_df if sample_df.isEmpty() else sample_df)
        .orderBy(xxhash64("id", "vector"))
        .limit(num_pivots)
    )
    pivots = project_to_sphere(
        np.unique(_to_matrix(sample_df.toArrow()["vector"], dimensions), axis=0),
        max_norm,
    )

    pivots_bc = df.sparkSession.sparkContext.broadcast(pivots)

    def assign_cells(vectors: np.ndarray) -> pa.Array:
        cosines = project_to_sphere(vectors, max_norm) @ pivots_bc.value.T
        columns = [
            cosines.argmax(axis=1).astype(np.int32),
            distance(cosines.max(axis=1)),
        ]
        return pa.StructArray.from_arrays(columns, ["cell", "away"])

    assigned_df = _deduplicate_by_id(valid_df).withColumn(
        "place", _map_vectors(assign_cells, "cell int, away double", dimensions)
    )
    assigned_df = scratch_table(assigned_df.select("id", "vector", "place.*"))
    num_shards = ceil(F.count("*") / shard_rows).cast("int").alias("parts")
    cells_df = materialize(
        assigned_df.groupBy("cell").agg(num_shards, F.max("away").alias("radius"))
    )
    radii = np.full(len(pivots), -np.inf)
    for cell, _, radius in cells_df.collect():
        radii[cell] = radius

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        tree = build_tree(
            shard["id"].to_numpy(), _to_matrix(shard["vector"], dimensions), max_norm
        )
        tree = tree._replace(
            vectors=tree.vectors.astype(
                shard["vector"].type.value_type.to_pandas_dtype()
            )
        )
        serialized = {
            name: [values.tobytes()] for name, values in tree._asdict().items()
        }
        return pa.table(
            {"cell": shard["cell"][:1], "part": shard["part"][:1], **serialized}
        )

    cells_df = broadcast_if_small(cells_df.drop("radius"), len(pivots))
    sharded_df = assigned_df.join(cells_df, "cell").withColumn(
        "part", _hash_bucket("id", "parts")
    )
    trees_df = scratch_table(
        sharded_df.groupBy("cell", "part").applyInArrow(build_shard_tree, _TREE_SCHEMA)
    )
    return VectorIndex(trees_df, cells_df, pivots, radii, max_norm, shard_rows)


def find_nearest_neighbours(
    queries: DataFrame,
    index: VectorIndex,
    k: int = 20,
    relaxation: float = 2.0,
    skip_own: bool = True,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's top `k` neighbours by inner product as `query_id`, `rank` (one-based), `id` and `score`.

    A `relaxation` of 1 gives an exact search. Higher values prune more and may miss a vector unless it is `relaxation`
    times closer than the k-th result. Scores are summed left to right in double precision, and ties go to the
    smaller id. `skip_own` excludes self-matches by key. Queries are filtered and deduplicated like indexed rows.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("Both k and the relaxation must be at least 1")
    max_norm = index.max_norm
    cells_bc = queries.sparkSession.sparkContext.broadcast((index.pivots, index.radii))
    search_fn = partial(
        _search_shard, k, relaxation, skip_own, index.dimensions, max_norm
    )

    def find_nearest_cell(vectors: np.ndarray) -> pa.Array:
        return pa.array(
            (project_to_equator(vectors) @ cells_bc.value[0].T).argmax(axis=1),
            pa.int32(),
        )

    def find_candidate_cells(vectors: np.ndarray, min_scores: np.ndarray) -> pa.Array:
        (pivots, radii), query_radii = cells_bc.value, distance(
            min_scores / np.linalg.norm(vectors, axis=1) / max_norm
        )
        is_candidate = ~can_prune(
            distance(project_to_equator(vectors) @ pivots.T),
            radii,
            query_radii[:, None],
            relaxation,
        )
        offsets = bounds_of(is_candidate.sum(axis=1))
        cells = is_candidate.nonzero()[1]
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), cells.astype(np.int32)
        )

    valid_df = (
        _deduplicate_by_id(_select_valid_vectors(queries, key, vector))
        .where(lit(len(index.pivots) > 0))
        .toDF("query_id", "vector")
    )
    valid_df = scratch_table(
        valid_df.withColumn(
            "home", _map_vectors(find_nearest_cell, "int", index.dimensions)
        )
    )
    initial_probes_df = valid_df.withColumns(
        {"cell": col("home"), "floor": lit(-np.inf)}
    )
    is_first_shard = expr("cell = home AND part = 0")
    initial_hits_df = scratch_table(
        _search_cells(initial_probes_df, index, is_first_shard, search_fn)
    )

    min_scores_df = initial_hits_df.groupBy("query_id").agg(
        when(F.count("*") == k, F.min("score")).alias("floor")
    )
    bounded_queries_df = valid_df.join(min_scores_df, "query_id", "left").fillna(
        {"floor": -np.inf}
    )
    candidate_cells = _map_vectors(
        find_candidate_cells, "array<int>", index.dimensions, "floor"
    )
    probes_df = scratch_table(
        bounded_queries_df.withColumn("cell", candidate_cells)
    ).withColumn("cell", explode("cell"))
    hits_df = initial_hits_df.union(
        _search_cells(probes_df, index, ~is_first_shard, search_fn)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "id", "score").where(
        col("rank") <= k
    )


def recall(results_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours present in the results, or 1 if `exact_df` is empty."""
    hits_df = exact_df.join(
        results_df.selectExpr("query_id", "id", "1 AS hit"), ["query_id", "id"], "left"
    )
    return hits_df.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Select valid (id, vector) rows. Float32 is only upcast inside tasks, which halves storage and shuffle size."""
    vector_type = (
        "array<float>"
        if df.select(vector).dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    vectors_df = df.select(
        col(key).cast("bigint").alias("id"),
        col(vector).cast(vector_type).alias("vector"),
    )
    # NaN sorts above infinity, so one comparison rejects both.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    is_valid = (
        isnotnull("id")
        & (max_abs > 0)
        & (max_abs < np.inf)
        & ~exists("vector", lambda x: x.isNull())
    )
    return vectors_df.where(is_valid)


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors, zero-padded or truncated to `dimensions`. Extra query elements would only be multiplied by 0."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _map_vectors(
    func: Callable[..., pa.Array], return_type: str, dimensions: int, *extra_cols: str
) -> Column:
    """Apply `func` as an Arrow UDF, in small batches because each vector is compared with every pivot."""

    def apply_in_batches(vectors: pa.Array, *columns: pa.Array) -> pa.Array:
        arrays = [
            _to_matrix(vectors, dimensions),
            *(column.to_numpy() for column in columns),
        ]
        batches = (
            slice(start, start + _BATCH_ROWS)
            for start in range(0, len(vectors), _BATCH_ROWS)
        )
        return pa.concat_arrays(
            [func(*(values[batch] for values in arrays)) for batch in batches]
        )

    return arrow_udf(apply_in_batches, return_type)("vector", *extra_cols)


def _hash_bucket(key: str, num_buckets_col: str) -> Column:
    return pmod(F.hash(key), col(num_buckets_col))


def _search_cells(
    probes_df: DataFrame, index: VectorIndex, shard_filter: Column, search: Callable
) -> DataFrame:
    """Search the shards matching `shard_filter` in each row's cell, with one tree and one query block per task."""
    blocks_df = probes_df.groupBy("cell").agg(
        ceil(F.count("*") / index.shard_rows).cast("int").alias("blocks")
    )
    layout_df = broadcast_if_small(
        materialize(blocks_df.join(index.cells, "cell")), len(index.pivots)
    )
    queries_df = (
        probes_df.join(layout_df, "cell")
        .withColumn("part", explode(expr("sequence(0, parts - 1)")))
        .where(shard_filter)
    )
    queries_df = queries_df.withColumn(
        "block", _hash_bucket("query_id", "blocks")
    ).select(*_TASK_KEY, "query_id", "vector", "floor")
    trees_df = index.trees.join(layout_df, "cell").withColumn(
        "block", explode(expr("sequence(0, blocks - 1)"))
    )
    cogrouped = queries_df.groupBy(_TASK_KEY).cogroup(
        trees_df.drop("parts", "blocks").groupBy(_TASK_KEY)
    )
    return cogrouped.applyInArrow(
        lambda asking, stored: search(asking, stored), _RESULT_SCHEMA
    )


def _search_shard(
    k: int,
    relaxation: float,
    skip_own: bool,
    dimensions: int,
    max_norm: float,
    asking: pa.Table,
    stored: pa.Table,
) -> pa.Table:
    query_ids = np.zeros(0, np.int64)
    ids = np.zeros(0, np.int64)
    scores = np.zeros(0)
    if len(asking) and len(stored):
        tree = _deserialize_tree(
            dimensions, **stored.select(Tree._fields).to_pylist()[0]
        )
        query_keys = asking["query_id"].to_numpy()
        queries = _to_matrix(asking["vector"], dimensions)
        min_scores = asking["floor"].to_numpy()
        top_k = Search(
            tree, queries, min_scores, query_keys if skip_own else None, k, max_norm
        ).run(relaxation)
        is_hit = top_k.scores > -np.inf
        query_ids = query_keys[is_hit.nonzero()[0]]
        ids = top_k.ids[is_hit]
        scores = top_k.scores[is_hit]
    return pa.table({"query_id": query_ids, "id": ids, "score": scores})


def _deserialize_tree(
    dimensions: int, ids: bytes, vectors: bytes, vantages: bytes, shells: bytes
) -> Tree:
    count = len(ids) // 8
    return Tree(
        np.frombuffer(ids, np.int64),
        np.frombuffer(vectors, f"f{len(vectors) // (count * dimensions)}")
        .reshape(count, -1)
        .astype(float),
        np.frombuffer(vantages).reshape(-1, dimensions + 1),
        np.frombuffer(shells).reshape(-1, 2),
    )
