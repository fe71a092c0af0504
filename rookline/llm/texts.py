"""Running Python over whole texts, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Texts are handed on in groups of about this many characters, so that working memory stays small.
GROUP_CHARS = 2_000_000


def in_groups(texts: Iterable[str], most: int = GROUP_CHARS) -> Iterator[list[str]]:
    """Consecutive texts, together no longer than ``most`` characters unless one text alone is."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > most:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def with_text_columns(
    docs: DataFrame,
    start: Callable[[], Callable[..., list[tuple]]],
    added: str,
    text: str = "text",
    keep: list[str] | None = None,
    beside: str | None = None,
) -> DataFrame:
    """``docs`` with columns computed from each whole text.

    ``start`` runs once per task and returns a function from a list of texts to
    one tuple per text, in the order of the columns in ``added`` (a DDL string).
    A null text counts as empty. An input column whose name equals an added one,
    in any letter case, is replaced. ``keep`` names the input columns to keep.
    The values of the kept column ``beside`` are passed on as a second list.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [f for f in docs.schema if f.name.lower() not in names and (keep is None or f.name in keep)]
    schema = StructType([StructField(f.name, f.dataType, True) for f in kept] + list(new))
    source = docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_whole_text"), *[F.col(f"`{f.name}`") for f in kept])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute, types = start(), None
        for batch in batches:
            types, at = types or arrow_types(new), 0
            for group in in_groups(x.as_py() for x in batch.column(0)):
                more = [batch.column(beside).slice(at, len(group)).to_pylist()] if beside else []
                arrays = [pa.array(c, t) for c, t in zip(zip(*compute(group, *more)), types)]
                yield pa.RecordBatch.from_arrays(batch.slice(at, len(group)).columns[1:] + arrays, names=[f.name for f in schema])
                at += len(group)

    return source.mapInArrow(run, schema)


def arrow_types(schema: StructType) -> list[pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_type

    return [to_arrow_type(f.dataType) for f in schema]


def id_remainder(key: str, divisor: int) -> Column:
    """crc32 of the key as text, modulo ``divisor``: a split that never depends on the data's order or size."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows (all, if there are fewer), chosen by a hash of ``key``."""
    total = rows.count()
    if total <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 40)) < int((1 << 40) * most / total))


def join_by_size(rows: DataFrame, groups: DataFrame, on: str) -> DataFrame:
    """Inner join with ``groups``, which has one row per value of ``on`` and the number ``n`` of its rows.

    Rows of a very large group would meet in one task. Such groups are few, as each holds
    over one in 10,000 of the rows, so they are broadcast and their rows stay where they are.
    The others grow with the data, so that join is planned as a shuffle at every size.
    """
    total = groups.agg(F.sum("n")).first()[0] or 0
    large = F.col("n") > max(1_000, total // 10_000)
    few = F.broadcast(groups.where(large))
    return rows.join(few, on).unionByName(rows.join(few.select(on), on, "left_anti").join(groups.where(~large).hint("merge"), on))
