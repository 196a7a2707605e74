"""Report responses as the analytics service sends them: JSON texts in folders.

``<root>/view_id=.../ga_date=.../page=.../`` holds the responses of one page, one JSON text
a line (or a file). The keys come from the folder names alone. A response can also be a refusal, or
be cut off by a lost connection; neither may pass for a day without sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import MCF_PAGES
from ledgerline.sources.pages import PAGE_KEYS

BROKEN, REFUSED, EMPTY, USABLE = "broken", "refused", "empty", "usable"
_CORRUPT = "corrupt"
_RESPONSE = T.StructType([*(MCF_PAGES[name] for name in ("nextLink", "totalResults", "rows")), T.StructField(_CORRUPT, T.StringType())])


def read_responses(spark: SparkSession, path: str, one_per_file: bool = False) -> DataFrame:
    """``view_id``, ``ga_date``, ``page`` and ``text`` of every saved response. Filters on the
    keys prune folders. With ``one_per_file`` a response may run over several lines."""
    schema = "text string, view_id string, ga_date date, page int"
    return spark.read.schema(schema).text(path, wholetext=one_per_file)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Adds ``status``, ``totalResults``, ``nextLink`` and ``rows`` to responses.

    ``broken``: the text is not one complete JSON object of the expected types; ``refused``: it has no
    ``totalResults``; ``empty``: it has no rows; ``usable``: all others.
    """
    parsed = responses.withColumn("_parsed", F.from_json("text", _RESPONSE, {"columnNameOfCorruptRecord": _CORRUPT}))
    found = F.col("_parsed")
    whole = found.isNotNull() & found[_CORRUPT].isNull() & F.trim(F.translate("text", "\r\n\t", "   ")).endswith("}")
    status = (
        F.when(~whole, BROKEN)
        .when(found["totalResults"].isNull(), REFUSED)
        .when(F.coalesce(F.size(found["rows"]), F.lit(0)) <= 0, EMPTY)
        .otherwise(USABLE)
    )
    return parsed.select(*PAGE_KEYS, "text", status.alias("status"), found["totalResults"].alias("totalResults"), found["nextLink"].alias("nextLink"), found["rows"].alias("rows"))


def rejected(parsed: DataFrame) -> DataFrame:
    """The refused and broken responses with their text, for fetching those pages again."""
    return parsed.where(F.col("status").isin(BROKEN, REFUSED)).select(*PAGE_KEYS, "status", "text")
