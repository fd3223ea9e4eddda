"""Text helpers for catalog description lines and storage paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus sign and digits only; `\z` so a trailing newline never passes.
INTEGER_TEXT = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_or_null(text: Column | str) -> Column:
    """The text as a BIGINT when it is exactly an integer, else NULL."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("long"))


def millis_to_seconds(text: Column | str) -> Column:
    """Epoch milliseconds given as text to whole epoch seconds, floored; NULL if not an integer."""
    ms = integer_or_null(text)
    whole = (ms - F.pmod(ms, F.lit(1000))).cast("decimal(20,0)")
    return (whole / F.lit(1000)).cast("long")


def top_level_field_count(struct_text: Column | str) -> Column:
    """Number of top-level fields in a ``struct name { type a, type b }`` description.

    Commas nested in ``(...)`` or ``<...>`` (``decimal(18,2)``,
    ``map<string,string>``) do not separate fields, at any depth; the body is
    walked character by character with a running depth. An empty body (or an
    empty value) has 0 fields; NULL stays NULL.
    """
    t = _col(struct_text)
    body = F.when(t.contains("{"), F.regexp_extract(t, r"\{(.*)\}", 1)).otherwise(t)
    body = F.trim(body)
    state = F.aggregate(
        F.split(body, ""),
        F.struct(F.lit(0).alias("depth"), F.lit(0).alias("commas")),
        lambda acc, ch: F.struct(
            (
                acc["depth"]
                + F.when(ch.isin("(", "<"), 1).when(ch.isin(")", ">"), -1).otherwise(0)
            ).alias("depth"),
            (acc["commas"] + F.when((ch == ",") & (acc["depth"] == 0), 1).otherwise(0)).alias(
                "commas"
            ),
        ),
    )
    return F.when(t.isNull(), F.lit(None).cast("int")).when(
        F.length(body) == 0, F.lit(0)
    ).otherwise(state["commas"] + 1).cast("int")


def path_below(path: Column | str, directory_name: Column | str) -> Column:
    """Part of ``path`` after the first ``/<directory_name>/`` segment; NULL if absent."""
    p, d = _col(path), _col(directory_name)
    marker = F.concat(F.lit("/"), d, F.lit("/"))
    pos = F.instr(p, marker)
    return F.when(pos > 0, p.substr(pos + F.length(marker), F.lit(1 << 30)))


def is_hidden_path(path: Column | str, table_name: Column | str) -> Column:
    """True when a segment of the path below the table folder starts with ``_`` or ``.``.

    Such files are job markers (``_SUCCESS``, ``_committed_*``) or leftovers
    of unfinished writes (``.hive-staging*``), never table data. A path that
    does not pass through the table folder is judged by its file name.
    """
    below = path_below(path, table_name)
    rest = F.coalesce(below, F.regexp_extract(_col(path), r"([^/]*)$", 1))
    return rest.rlike(r"(^|/)[_.]")
