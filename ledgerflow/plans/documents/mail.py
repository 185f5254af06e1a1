"""Mail archives: split raw messages, parse Date headers, load incrementally.

Messages are rows of raw text (one message per row), so parsing is row-local column
expressions and the archive load is an anti join against the stored ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import if_stored

MESSAGE_COLUMNS = ["id", "email", "subject", "headers", "body"]

_BRACKETED = r"<([^<>\s]+@[^<>\s]+)>"
_PLAIN = r"([^<>\s]+@[^<>\s]+)"


def _single(matches: Column) -> Column:
    return F.when(F.size(matches) == 1, matches.getItem(0))


def parse_mail(raw: DataFrame, id_col: str = "id", text_col: str = "raw") -> DataFrame:
    """Split raw messages into sender, subject, headers and body.

    A message must start with 'From ' and have a blank line between headers and body;
    otherwise it is rejected with the reason. The sender is the address on the 'From:'
    header, the bracketed form first, kept only when exactly one address matches,
    lower-cased. The subject is the rest of the 'Subject:' line.
    """
    text = F.regexp_replace(F.col(text_col), "\r\n", "\n")
    gap = F.instr(text, "\n\n")
    reason = (F.when(~text.startswith("From "), "no_from_line")
              .when(gap == 0, "no_blank_line"))
    headers = F.when(reason.isNull(), F.substr(text, F.lit(1), gap - 1))
    body = F.when(reason.isNull(), F.substr(text, gap + 2))
    from_line = F.regexp_extract(headers, r"(?m)^From: (.*)$", 1)
    bracketed = F.regexp_extract_all(from_line, F.lit(_BRACKETED), 1)
    plain = F.regexp_extract_all(from_line, F.lit(_PLAIN), 1)
    email = F.lower(F.coalesce(_single(bracketed), _single(plain)))
    subject = F.regexp_extract(headers, r"(?m)^Subject: (.*)$", 1)
    return raw.select(
        F.col(id_col).cast("long").alias("id"),
        F.when(reason.isNull(), email).alias("email"),
        F.when(reason.isNull() & (F.regexp_extract(headers, r"(?m)^(Subject: )", 1) != ""), subject)
        .alias("subject"),
        headers.alias("headers"), body.alias("body"), reason.alias("reject_reason"))


# Date header shapes accepted after the weekday: day, month name, 2- or 4-digit year,
# time with or without seconds, optional numeric zone.
_DATE = (r"^\s*(\d{1,2}) ([A-Za-z]{3}) (\d{4}|\d{2}) (\d{1,2}):(\d{2})(?::(\d{2}))?"
         r"(?:\s+([+-]\d{4}))?\s*$")
MONTHS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")


def parse_mail_date(header: Column) -> Column:
    """UTC timestamp from a Date header value such as 'Sat, 5 Jan 2008 09:12:18 -0500'.

    The weekday and comma are dropped and the next 26 characters are read; 2-digit years
    69-99 are 19xx and 00-68 20xx; seconds are optional; a missing zone or -0000 is UTC;
    any other shape gives NULL.
    """
    after_weekday = F.regexp_replace(header, r"^\s*[A-Za-z]{3},\s*", "")
    s = F.substring(after_weekday, 1, 26)

    def g(i: int) -> Column:
        return F.regexp_extract(s, _DATE, i)

    ok = F.regexp_like(s, F.lit(_DATE))
    year = g(3).cast("int")
    year = F.when(F.length(g(3)) == 2, F.when(year >= 69, year + 1900).otherwise(year + 2000)).otherwise(year)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.upper(g(2))).cast("int")
    sec = F.when(g(6) == "", F.lit(0)).otherwise(g(6).cast("int"))
    local = F.try_make_timestamp_ntz(year, month, g(1).cast("int"), g(4).cast("int"), g(5).cast("int"), sec)
    zone = F.when(g(7) == "", F.lit("+0000")).otherwise(g(7))
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = sign * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 4, 2).cast("int"))
    utc = F.timestamp_add("MINUTE", -minutes, local)
    return F.when(ok & (month > 0), utc)


def _stored_ids(spark: SparkSession, path: str) -> DataFrame | None:
    stored = if_stored(lambda: spark.read.parquet(path))
    return None if stored is None else stored.select("id")


def incremental_load(parsed: DataFrame, archive_path: str) -> int:
    """Append accepted messages with an id above the archive's highest (0 when empty),
    never inserting an id twice; returns the resume point used."""
    spark = parsed.sparkSession
    ok = parsed.where(F.col("reject_reason").isNull()).select(*MESSAGE_COLUMNS)
    stored = _stored_ids(spark, archive_path)
    start = 0
    if stored is not None:
        start = stored.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        ok = ok.where(F.col("id") > F.lit(start)).join(stored, "id", "left_anti")
    ok.dropDuplicates(["id"]).write.mode("append").parquet(archive_path)
    return int(start)
