"""Mail merge of contract templates into named documents, one per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATE_FORMAT = "dd/MM/yyyy"
NAME_DATE_FORMAT = "ddMMyyyy"


def fill(template: Column, fields: Sequence[str], date_fields: Sequence[str] = ()) -> Column:
    """Replace every ``{{field}}`` in the template with the row's value; dates are
    written dd/MM/yyyy and a NULL value leaves an empty string."""
    out = template
    for f in fields:
        value = F.date_format(F.col(f), DATE_FORMAT) if f in date_fields else F.col(f).cast("string")
        out = F.replace(out, F.lit("{{" + f + "}}"), F.coalesce(value, F.lit("")))
    return out


def merge_templates(rows: DataFrame, templates: DataFrame, key: str, fields: Sequence[str],
                    date_fields: Sequence[str], name_col: str, date_col: str) -> DataFrame:
    """One document per row: the template chosen by the row's ``key`` (a template table
    of one row per key, broadcast), filled with the row's fields, named
    ``<key>_<name>_<ddMMyyyy>``. Rows whose key has no template get no document."""
    t = templates.select(F.col(key).alias("__key"), F.col("template"))
    j = rows.join(F.broadcast(t), rows[key] == F.col("__key"))
    file_name = F.concat_ws("_", F.col(key), F.col(name_col),
                            F.date_format(F.col(date_col), NAME_DATE_FORMAT))
    return j.select(*rows.columns, file_name.alias("file_name"),
                    fill(F.col("template"), fields, date_fields).alias("document"))


# Contract template groups: the four leader grades, plain agents and trainees.
CONTRACT_GROUPS = ("GM", "RM", "DM", "FM", "FC", "TRAINEE")
CONTRACT_FIELDS = ("name", "agent", "id_card", "area", "appointed_date", "cutoff")
CONTRACT_DATES = ("appointed_date", "cutoff")


def contract_group(grade: Column, name: Column) -> Column:
    """Template group of an agent: dummy (trainee) leaders, the leader grade, else FC."""
    return (F.when(name.startswith("DUMMY"), F.lit("TRAINEE"))
            .when(grade.isin("GM", "RM", "DM", "FM"), grade)
            .otherwise(F.lit("FC")))


def merge_contracts(agents: DataFrame, contract_templates: DataFrame) -> DataFrame:
    """One contract per agent, from its row at its latest cutoff and the template of its
    group, named ``<group>_<name>_<ddMMyyyy of cutoff>``."""
    columns = [c for c in agents.columns if c not in ("agent", "cutoff")]
    latest = agents.groupBy("agent").agg(F.max(F.struct("cutoff", *columns)).alias("row"))
    rows = latest.select("agent", "row.*").withColumn("contract_group", contract_group(F.col("grade"), F.col("name")))
    return merge_templates(rows, contract_templates, "contract_group", CONTRACT_FIELDS,
                           CONTRACT_DATES, "name", "cutoff")
