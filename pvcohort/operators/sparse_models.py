"""Least squares with very many 0/1 predictors, of which each row has few.

The cross-product matrix of 100,000 predictors is too large to build.  Conjugate gradients only
need its product with a vector: each iteration sends the coefficients to all tasks, which take
their rows' predictions and sum them up by predictor.  The driver holds a few vectors with one
number per coefficient; rows never leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvcohort.session import cut_lineage

TOLERANCE = 1e-13
MAX_ITERATIONS = 5_000


def numbered_names(names: DataFrame, name: str, number: str = "column") -> DataFrame:
    """The distinct values of ``name`` numbered from 0 in ascending order.

    There are as many as coefficients, which the driver holds anyway, so one window may number them.
    """
    return names.select(name).distinct().withColumn(number, F.row_number().over(Window.orderBy(name)) - 1)


@dataclass
class SparseRows:
    """Rows of a sparse model, stored once and read by every iteration.

    ``rows`` has y and weight (double), dense (an array of ``n_dense`` doubles) and columns (an array of
    predictor numbers below ``n_columns``, each of which is 1 in that row).
    """
    rows: DataFrame
    n_dense: int
    n_columns: int

    def __post_init__(self):
        self.rows = cut_lineage(self.rows.select(
            F.col("y").cast("double"), F.col("weight").cast("double"), F.col("dense").cast("array<double>"), F.col("columns").cast("array<int>")))

    def _sums(self, coefficients: np.ndarray | None, squared: bool = False) -> np.ndarray:
        """For each predictor, the weighted sum over rows of the predictor times the row's prediction.

        Without ``coefficients`` the row's y stands for its prediction, and with ``squared`` the
        predictor itself does.
        """
        m, size = self.n_dense, self.n_dense + self.n_columns

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for b in batches:
                n = len(b)
                y, weight = (np.asarray(b[c]) for c in ("y", "weight"))
                dense = np.asarray(b["dense"].flatten()).reshape(n, m)
                columns, row = np.asarray(b["columns"].flatten()), np.repeat(np.arange(n), np.asarray(b["columns"].value_lengths()))
                if squared:
                    total[:m] += weight @ dense ** 2
                    total[m:] += np.bincount(columns, weight[row], size - m)
                    continue
                if coefficients is not None:
                    y = dense @ coefficients[:m] + np.bincount(row, coefficients[m:][columns], n)
                total[:m] += (weight * y) @ dense
                total[m:] += np.bincount(columns, (weight * y)[row], size - m)
            place = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "value"])

        sums = self.rows.mapInArrow(add, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
        out = np.zeros(size)
        out[sums["place"].to_numpy(np.int64)] = sums["value"]
        return out

    def fit(self, penalty: float = 0.0) -> np.ndarray:
        """The coefficients, dense ones first, that minimise the weighted sum of squared residuals plus
        ``penalty`` times the squared coefficients of the 0/1 predictors.

        Where predictors are collinear and not penalised, this is one of the minima.
        """
        extra = np.concatenate([np.zeros(self.n_dense), np.full(self.n_columns, penalty)])
        scale = self._sums(None, squared=True) + extra
        scale = np.where(scale > 0, scale, 1.0)
        rest = self._sums(None)
        fitted, step = np.zeros(len(rest)), rest / scale
        size = first = rest @ step
        for _ in range(MAX_ITERATIONS):
            if size <= TOLERANCE ** 2 * first:
                return fitted
            image = self._sums(step) + extra * step
            length = size / (step @ image)
            fitted, rest = fitted + length * step, rest - length * image
            new = rest @ (rest / scale)
            step, size = rest / scale + new / size * step, new
        raise ArithmeticError(f"the fit did not settle in {MAX_ITERATIONS} iterations")

    def squared_residuals(self, coefficients: np.ndarray) -> float:
        """The weighted sum of squared residuals."""
        m = self.n_dense

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for b in batches:
                row = np.repeat(np.arange(len(b)), np.asarray(b["columns"].value_lengths()))
                fitted = (np.asarray(b["dense"].flatten()).reshape(len(b), m) @ coefficients[:m]
                          + np.bincount(row, coefficients[m:][np.asarray(b["columns"].flatten())], len(b)))
                total += float(np.asarray(b["weight"]) @ (np.asarray(b["y"]) - fitted) ** 2)
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["total"])

        return float(self.rows.mapInArrow(add, "total double").agg(F.sum("total")).first()[0] or 0.0)

    def parts(self) -> int:
        """Into how many parts the 0/1 predictors fall that no row connects.

        Each task reduces its rows to a forest of links, and one more pass over the forests joins them;
        it needs one number per predictor, whatever the number of rows.
        """
        size = self.n_columns

        def forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            root = list(range(size))

            def top(i: int) -> int:
                while root[i] != i:
                    root[i] = i = root[root[i]]
                return i

            for b in batches:
                for columns in b["columns"].to_pylist():
                    for c in columns[1:]:
                        root[top(c)] = top(columns[0])
            links = [[i, top(i)] for i in range(size) if root[i] != i]
            yield pa.RecordBatch.from_arrays([pa.array(links, pa.list_(pa.int32()))], ["columns"])

        links = self.rows.select("columns").mapInArrow(forest, "columns array<int>")
        return size - links.repartition(1).mapInArrow(forest, "columns array<int>").count()


def additive_fit(cells: DataFrame, a: str, b: str) -> tuple[float, int]:
    """Residual sum of squares of cell means under an additive model of two factors, and the model's rank.

    ``cells`` has one row per pair of levels that occurs: the levels, n and mean.
    """
    levels = cells.select(F.lit("a").alias("factor"), F.col(a).cast("string").alias("level")).unionByName(
        cells.select(F.lit("b").alias("factor"), F.col(b).cast("string").alias("level"))).distinct()
    numbered = cut_lineage(levels.withColumn("column", F.row_number().over(Window.orderBy("factor", "level")) - 1))
    of = {f: numbered.where(F.col("factor") == f).select(F.col("level").alias(f"level_{f}"), F.col("column").alias(f"column_{f}")) for f in "ab"}
    centre = cells.agg(F.sum(F.col("n") * F.col("mean")) / F.sum("n")).first()[0] or 0.0  # keeps the squares small
    rows = (cells.join(of["a"], F.col(a).cast("string") == F.col("level_a")).join(of["b"], F.col(b).cast("string") == F.col("level_b"))
            .select((F.col("mean") - centre).alias("y"), F.col("n").alias("weight"), F.array().alias("dense"), F.array("column_a", "column_b").alias("columns")))
    model = SparseRows(rows, 0, numbered.count())
    return model.squared_residuals(model.fit()), model.n_columns - model.parts()
