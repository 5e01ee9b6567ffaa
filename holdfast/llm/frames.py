"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.session import overridden, get_shuffle_partitions
from holdfast.sources.staging import stage

SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Corpus:
    """Documents with their extra columns temporarily aliased to avoid name collisions."""

    def __init__(self, docs: DataFrame) -> None:
        self._names = docs.columns
        if not {"doc_id", "text"} <= set(self._names):
            raise ValueError(
                f"Documents need the columns doc_id and text, not {self._names}"
            )
        required_cols = {self._names.index(name): name for name in ("doc_id", "text")}
        self.rows = docs.toDF(
            *[required_cols.get(i, f"_extra_{i}") for i in range(len(self._names))]
        )

    def aliases(self, name: str | None) -> list[str]:
        """Return the aliases in :attr:`rows` of the columns originally called ``name``."""
        return [
            alias
            for alias, original in zip(self.rows.columns, self._names)
            if original == name
        ]

    def restore(self, rows: DataFrame) -> DataFrame:
        """Restore exactly the original columns on a DataFrame derived from :attr:`rows`."""
        return rows.select(*self.rows.columns).toDF(*self._names)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a non-null string."""
    return Corpus(docs).rows.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def document_key() -> Column:
    """Build a composite key that identifies a document even if ids are duplicated or null.

    Keys sort by id, nulls last.
    """
    return F.struct(
        F.isnull("doc_id").alias("has_no_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    An expression used inside a lambda is otherwise re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def one_based_indexes(count: Column) -> Column:
    """Return an array of the integers from 1 to ``count``, empty if ``count`` is below 1."""
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(
        F.array().cast("array<int>")
    )


def double_array_literal(weights: Iterable[float]) -> Column:
    """Build an array of doubles as a single literal.

    ``F.lit`` would create one literal per element, and an array parsed from text in SQL may be
    re-parsed on every lookup.
    """
    jvm_vectors = SparkSession.active()._jvm.org.apache.spark.mllib.linalg.Vectors
    return F.lit(jvm_vectors.parse(f"[{','.join(map(str, weights))}]").toArray())


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared staging folder and clean up its upstream shuffle files."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return stage(df)


def salt(df: DataFrame, *columns: str | Column) -> Column:
    """Return a salt that hashes ``columns`` evenly into one bucket per shuffle partition."""
    return F.pmod(
        F.xxhash64(*columns), F.lit(get_shuffle_partitions(df.sparkSession))
    ).cast("int")


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **aggregates: tuple[Callable[[str | Column], Column], str | Column],
) -> DataFrame:
    """Add group aggregates to each row, specified as ``name=(F.sum | F.min | F.max, column)``.

    Groups are salted on ``salt_by`` to spread skewed keys evenly across tasks.
    ``rows`` is scanned twice and its keys must not be null.
    """
    salted_df = rows.withColumn("_salt", salt(rows, salt_by))
    partial_df = salted_df.groupBy(*keys, "_salt").agg(
        *[agg_fn(column).alias(name) for name, (agg_fn, column) in aggregates.items()]
    )
    window = Window.partitionBy(*keys)
    final_aggs = {
        name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()
    }
    return salted_df.join(partial_df.withColumns(final_aggs), [*keys, "_salt"]).drop(
        "_salt"
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return the texts for up to ``max_rows`` ids in ``labels``, sampled by a hash of the id."""
    labelled_ids = labels.select(F.col("doc_id").cast("long")).dropna().distinct()
    sampled_ids = labelled_ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return select_texts(docs).join(F.broadcast(sampled_ids), "doc_id", "left_semi")
