"""Landed film documents: newline-delimited JSON, one film per line.

A landed line is parsed under the fixed raw schema in permissive mode: unknown
keys are ignored, a mistyped field becomes NULL on its own, and a line that is
not exactly one JSON object becomes an all-NULL document (it is still counted,
and the cleaning job drops it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schemas import RAW_FILM

# Batch files written by `write_landing` and files landed by other tools.
LANDING_GLOB = "*.{json,txt}"


def parse_film_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One raw film document per landed line, flattened to the raw schema's columns.

    `keep` names line columns (such as `line_id` or `landed_at`) to carry along.
    """
    line = F.when(is_json_object(F.col(line_col)), F.col(line_col))
    # A generator is never copied into later filters and projections, so each line is parsed once.
    return lines.select(*keep, F.inline(F.array(F.from_json(line, RAW_FILM, {"allowNonNumericNumbers": "false"}))))


def is_json_object(c: Column) -> Column:
    """True when the text is exactly one JSON object.

    NULL, empty, truncated or non-object text gives False, and so does text with
    anything after the object.  The parser stops where its value ends, so the text
    is read as the only element of an array and as the value of an object: nothing
    after the text's own object can close both early."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    element = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<struct<_:string>>", strict)
    value = F.from_json(F.concat(F.lit('{"_":'), c, F.lit("}")), "struct<_:struct<_:string>>", strict)
    return F.coalesce(c.rlike(r"^\s*\{") & (F.size(element) == 1) & F.try_element_at(element, F.lit(1)).isNotNull()
                      & value["_"].isNotNull(), F.lit(False))


def read_raw(spark: SparkSession, path: str, glob: str = LANDING_GLOB) -> DataFrame:
    """Scan every landed batch file under `path` with the fixed raw schema.

    Raises FileNotFoundError when no batch file exists, instead of silently
    returning an empty table.
    """
    df = spark.read.schema(RAW_FILM).option("pathGlobFilter", glob).option("recursiveFileLookup", "true").json(path)
    if not df.inputFiles():
        raise FileNotFoundError(f"no landed batch file under {path}")
    return df


def merge_document(details: Column, credits: Column) -> Column:
    """The details object with the credits object nested under key `credits`.

    The details text is kept (unknown keys included); the credits object is
    spliced in before the closing brace.  Line breaks, which JSON allows between
    fields only, become spaces, so that the document is one landed line.
    """
    details, credits = (F.regexp_replace(c, r"[\r\n]+", " ") for c in (details, credits))
    empty_object = details.rlike(r"^\s*\{\s*\}\s*$")
    spliced = F.concat(F.regexp_replace(details, r"\}\s*$", ""), F.lit(',"credits":'), credits, F.lit("}"))
    alone = F.concat(F.lit('{"credits":'), credits, F.lit("}"))
    return (F.when(credits.isNull(), details)
            .when(empty_object, alone)
            .otherwise(spliced))


def write_landing(documents: DataFrame, path: str, mode: str = "errorifexists",
                  batch_size: int = 100, doc_col: str = "document") -> None:
    """Write documents as UTF-8 newline-delimited JSON batch files of at most `batch_size` lines.

    The save mode is explicit, so landing a second run into a used folder is
    a decision of the caller, not an accident.
    """
    (documents.select(F.col(doc_col).alias("value"))
     .write.mode(mode)
     .option("maxRecordsPerFile", batch_size)
     .option("encoding", "UTF-8")
     .text(path))


def union_batches(*batches: DataFrame) -> DataFrame:
    """Append batches by column name, keeping duplicates; a column missing from a batch is NULL there."""
    if not batches:
        raise ValueError("no batch to union")
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def write_raw_batches(raw: DataFrame, path: str, mode: str = "errorifexists", batch_size: int = 100) -> None:
    """Write parsed raw film documents (raw-schema columns) back as NDJSON batch files of at most
    `batch_size` lines; reading them with `read_raw` gives the same documents."""
    (raw.select(*[f.name for f in RAW_FILM.fields if f.name in raw.columns])
     .write.mode(mode)
     .option("maxRecordsPerFile", batch_size)
     .option("ignoreNullFields", "true")
     .json(path))
