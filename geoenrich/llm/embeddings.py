"""Near-duplicate vectors: spherical k-means cells, with exact blocked cosines inside them.

Equal vectors are one class from the start, so copies are counted and never compared.
A class lives in the cell of its nearest centroid and visits the cells that vectors linked
to it can live in, which is where neighbours across a border are met. A cell with many
classes is cut into blocks and every pair of blocks is a task of its own. Such a task
returns counts and a spanning forest of its links, never the pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.operators.components import connected_components
from geoenrich.storage import cut_lineage

#: Classes that k-means is fitted on at most, classes aimed at in a cell, and most cells.
#: Beyond them cells grow and are cut into more blocks, so that no link is lost.
FIT_ROWS = 20_000
CELL_ROWS = 1_000
MOST_CELLS = 4_096
BLOCK_ROWS = 1_024


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit centroids of unit vectors; the first vectors start them, empty cells keep theirs."""
    centroids = vectors[:cells].copy()
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        size = np.linalg.norm(sums, axis=1)
        centroids[size > 1e-9] = sums[size > 1e-9] / size[size > 1e-9, None]
    return centroids


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is ``least_cosine`` or more.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Returns per row ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (smallest ``vec_id`` reachable) and ``kept`` (one row id per group). Null and zero
    vectors, those with null or non-finite components, and rows without a label or id
    link with nothing. Vectors of different lengths never link.
    """
    value = F.col("embedding").cast("array<double>")
    usable = (
        (F.size(value) > 0)
        & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(value, lambda x: x != 0)
        & F.col("label").isNotNull()
        & F.col("vec_id").isNotNull()
    )
    rows = vectors.select("vec_id", F.when(usable, F.col("label")).alias("label"), F.when(usable, value).alias("value"))
    same = ["label", "value"]
    classes = cut_lineage(
        rows.where(F.col("value").isNotNull()).groupBy(*same).agg(F.min("vec_id").alias("class_id"), F.count(F.lit(1)).alias("copies"))
    )
    part = ["label", "size", "cell"]
    placed = cut_lineage(_in_cells(classes, least_cosine))
    blocks = placed.groupBy(*part).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    block = F.pmod(F.xxhash64("class_id"), F.col("blocks"))
    dealt = (
        placed.join(blocks, part)
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
    )
    found = cut_lineage(
        dealt.select(*part, "low", "high", "block", "class_id", "copies", "home", "value")
        .groupBy(*part, "low", "high")
        .applyInPandas(_linker(least_cosine), "class_id long, n_links long, root long")
    )
    links = found.groupBy("class_id").agg(F.sum("n_links").alias("others"))
    groups = connected_components(found.select("class_id", "root"))
    named = (
        classes.join(links, "class_id", "left")
        .join(groups, F.col("class_id") == F.col("node"), "left")
        .select(*same, (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "class_id").alias("component_id"))
    )
    return rows.join(named, same, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("long").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(False)).alias("kept"),
    )


def _in_cells(classes: DataFrame, least_cosine: float) -> DataFrame:
    """A row for each class and cell that it lives in or visits. Every label has cells of its own.

    Let y live in the cell of centroid h and x in that of c. Linked, they are at most
    ``far = sqrt(2 - 2 * least_cosine)`` apart, and x is nearer to c, so ``y.(h - c)`` is at
    most ``far * |h - c|``. Visiting all cells within that bound finds every link. In many
    dimensions the way from y to x hardly ever points along h - c, and three standard
    deviations of its share, ``3 / sqrt(dimensions)``, are enough.
    """
    part = ["label", F.size("value").alias("size")]
    large = classes.groupBy(*part).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CELL_ROWS).orderBy(F.desc("n")).limit(MOST_CELLS).collect()
    sample = classes.orderBy(F.xxhash64("class_id")).limit(FIT_ROWS).select("label", "value").toPandas()
    sizes, left, centroids = sample["value"].map(len), MOST_CELLS, {}
    for label, size, n in large:
        fitted = sample["value"][(sample["label"] == label) & (sizes == size)].tolist()
        if min(len(fitted), left) > 1:
            found = spherical_kmeans(_unit(np.array(fitted)), min(len(fitted), left, -(-n // CELL_ROWS)))
            apart = np.linalg.norm(found[:, None] - found[None], axis=2) if len(found) < 512 else np.sqrt(np.maximum(0, 2 - 2 * found @ found.T))
            centroids[label, size] = found, apart * np.sqrt(2 - 2 * least_cosine) * min(1, 3 / np.sqrt(size)) + 1e-9
            left -= len(found)
    shared = classes.sparkSession.sparkContext.broadcast(centroids)

    @F.pandas_udf("array<int>")
    def cells(labels: pd.Series, values: pd.Series) -> pd.Series:
        out = pd.Series([[0]] * len(values), dtype=object)
        for key, at in values.groupby([labels, values.map(len)]).groups.items():
            if key in shared.value:
                found, reach = shared.value[key]
                near = _unit(np.array(values[at].tolist())) @ found.T
                homes = near.argmax(axis=1)
                visited = near.max(axis=1, keepdims=True) - near <= reach[homes]
                visited[np.arange(len(at)), homes] = False
                for k, home, others in zip(at, homes, visited):
                    out[k] = [home, *np.flatnonzero(others)]
        return out

    spread = classes.withColumn("cells", cells("label", "value"))
    return spread.select("*", F.posexplode("cells").alias("place", "cell")).select(
        "label", F.size("value").alias("size"), "cell", "class_id", "copies", (F.col("place") == 0).alias("home"), "value"
    )


def _linker(least: float):
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        """Count each class's links to the classes at home here, and join linked ones to a root."""
        unit = _unit(np.array(rows["value"].tolist()))
        ids, block = rows["class_id"].to_numpy(), rows["block"].to_numpy()
        linked = unit @ unit.T >= least
        np.fill_diagonal(linked, False)
        if rows["low"].iat[0] != rows["high"].iat[0]:
            linked &= block[:, None] != block[None, :]
        counts = linked @ (rows["copies"].to_numpy() * rows["home"].to_numpy()).astype(np.float64)
        some = np.flatnonzero(linked.any(axis=1))
        linked, roots, before = linked[np.ix_(some, some)], ids[some], None
        far = np.iinfo(np.int64).max
        while before is None or (roots != before).any():
            before = roots
            roots = np.minimum(roots, np.where(linked, roots[None, :], far).min(axis=1, initial=far))
        return pd.DataFrame({"class_id": ids[some], "n_links": counts[some].astype(np.int64), "root": roots})

    return link
