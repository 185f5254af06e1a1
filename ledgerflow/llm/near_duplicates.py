"""Groups of near-duplicate texts from compressed min-wise sketches.

Texts with equal shingle sets are one class from the start. Classes whose sketches agree in
a band are candidates. Each band's bucket has a lead, the member that shares most buckets with
others, as the original of a group of copies does. A lead and all members of its buckets are a
star. First the full sets of a star's members are compared with the lead's, then with each other
by what sets them apart from the lead, which is little among copies. Both comparisons are exact,
and only as many links leave a star as join its groups, so no step lists all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.shingles import REGISTERS, mixed, shingle_set, sketch
from ledgerflow.session import materialize

#: A band is four registers, which one long holds.
BAND = 4
BANDS = REGISTERS // BAND
#: A star's members are compared in shares of about so many, or so many shingles that set them apart.
SHARE, SHARE_SHINGLES = 2048, 1 << 21


def sketch_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``doc``, checksum of the text, set size, two fingerprints of the set, and bands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                sizes, prints, bands = [], [], []
                for value in batch.column(2):
                    shingles = shingle_set(value.as_py())
                    sizes.append(len(shingles))
                    prints.append([int(mixed(shingles, k).sum(dtype=np.uint64).astype(np.int64)) for k in (1, 2)])
                    bands.append(sketch(shingles).view(np.int64) if len(shingles) else None)
                one, two = zip(*prints)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(one, pa.int64()),
                     pa.array(two, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                    names=["doc", "checksum", "n", "print_a", "print_b", "bands"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("checksum"), F.col(text)).mapInArrow(
        run, f"doc {kind}, checksum bigint, n bigint, print_a bigint, print_b bigint, bands array<bigint>")


def _apart_from_lead(led: DataFrame, classes: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """For each ``lead`` and ``node`` of a star: their set sizes, and the shingles that only one of them has.

    Large stars are dealt in parts, each of which gets the lead's text first.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.zeros(0, np.uint64)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch, found = whole.slice(at, 256), []
                for lead, node, body in zip(*(batch.column(c) for c in ("lead", "node", "body"))):
                    shingles = shingle_set(body.as_py())
                    if lead == node:
                        first = shingles
                    else:
                        apart = np.setxor1d(first, shingles, assume_unique=True).view(np.int64)
                        found.append((lead.as_py(), node.as_py(), len(first), len(shingles), apart))
                columns = list(zip(*found)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(columns, [pa.int64()] * 4 + [pa.list_(pa.int64())])],
                    names=["lead", "node", "n_lead", "n", "apart"])

    parts = led.groupBy("lead").agg(F.ceil(F.count("*") / SHARE).cast("int").alias("parts"))
    members = led.join(parts, "lead").select("lead", F.pmod("node", "parts").cast("int").alias("part"), "node")
    leads = parts.select("lead", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("lead").alias("node"))
    wanted = members.unionByName(leads).join(classes.select("node", "doc", "checksum"), "node")
    whole = docs.select(F.col(key).alias("__doc"), F.xxhash64(text).alias("__sum"), F.col(text).alias("body"))
    same = F.col("__doc").eqNullSafe(F.col("doc")) & (F.col("__sum") == F.col("checksum"))
    return (whole.join(wanted, same).select("lead", "part", "node", "body")
            .repartition("lead", "part").sortWithinPartitions("lead", "part", F.col("node") != F.col("lead"))
            .mapInArrow(compare, "lead bigint, node bigint, n_lead bigint, n bigint, apart array<bigint>"))


def _links_in_star(rows: pa.Table, similarity: int) -> pa.Table:
    """Links that join members of a star which are not similar to its lead with others.

    What sets two members apart is what only one of them has in ``apart``. A shingle that most
    members have there is noted for the others instead, which changes no such difference.
    """
    node, n, near = (rows[c].to_numpy() for c in ("node", "n", "near"))
    apart, many = rows["apart"].combine_chunks(), len(node)
    owner = np.repeat(np.arange(many), apart.value_lengths().to_numpy())
    _, shingle, count = np.unique(apart.flatten().to_numpy(), return_inverse=True, return_counts=True)
    usual = count > many / 2
    turned = usual[shingle]
    has = np.zeros((usual.sum(), many), bool)
    has[(np.cumsum(usual) - 1)[shingle[turned]], owner[turned]] = True
    lacked, lacking = np.nonzero(~has)
    shingle = np.concatenate([shingle[~turned], np.flatnonzero(usual)[lacked]])
    owner = np.concatenate([owner[~turned], lacking])

    size, count = np.bincount(owner, minlength=many), np.bincount(shingle, minlength=len(count))
    owners = owner[np.argsort(shingle, kind="stable")]
    start = np.cumsum(count) - count
    own = shingle[np.argsort(owner, kind="stable")]
    end = np.cumsum(size)
    group, found = np.where(near, -1, np.arange(many)), []
    for i in np.flatnonzero(~near):
        mine = own[end[i] - size[i]:end[i]]
        times = count[mine]
        at = np.repeat(start[mine] - np.cumsum(times) + times, times) + np.arange(times.sum())
        gap = size[i] + size - 2 * np.bincount(owners[at], minlength=many)
        linked = np.flatnonzero((100 * (n[i] + n - gap) >= similarity * (n[i] + n + gap)) & (group != group[i]))
        joined, one_of = np.unique(group[linked], return_index=True)
        found += [(node[i], node[j]) for j in linked[one_of]]
        if len(joined):
            group[np.isin(group, joined)] = group[i]
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def _links(stars: DataFrame, similarity: int) -> DataFrame:
    """Links (a, b) that join all similar texts of each star, its lead included.

    A star is cut into shares, and each two of them meet in a group of their own.
    """
    gap, total = F.size("apart"), F.col("n") + F.col("n_lead")
    judged = stars.withColumn("near", 100 * (total - gap) >= similarity * (total + gap))
    size = F.greatest(F.count("*") / SHARE, F.sum(gap) / SHARE_SHINGLES)
    open_stars = (judged.groupBy("lead").agg(F.ceil(size).cast("int").alias("shares"), F.bool_and("near").alias("done"), F.count("*").alias("members"))
                  .where("NOT done AND members > 1").select("lead", "shares"))
    others = F.filter(F.sequence(F.lit(0), F.col("shares") - 1), lambda x: (x != F.col("share")) | (F.col("shares") == 1))
    meeting = (judged.join(open_stars, "lead").withColumn("share", F.pmod("node", "shares").cast("int"))
               .withColumn("other", F.explode(others))
               .select("lead", F.least("share", "other").alias("one"), F.greatest("share", "other").alias("two"), "node", "n", "near", "apart"))

    def compare(rows: pa.Table) -> pa.Table:
        return _links_in_star(rows, similarity)

    among = meeting.groupBy("lead", "one", "two").applyInArrow(compare, "a bigint, b bigint")
    return judged.where("near").select(F.col("lead").alias("a"), F.col("node").alias("b")).unionAll(among)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: int = 85) -> DataFrame:
    """Find each document's group of near duplicates.

    Two texts are linked if their sets of five-word shingles share at least ``similarity``
    percent of their union. Returns ``doc``, the checksum of its text, n_shingles and
    component_id, the least key that links reach. Texts without words have 0 shingles and stay alone; rows with a NULL key take
    part and show their group's least key; repeated rows are one class. Columns other than
    ``key`` and ``text`` are not read, and an empty table gives an empty result.
    """
    sketched = materialize(sketch_texts(docs, key, text))
    same = ["n", "print_a", "print_b"]
    classes = materialize(
        sketched.where("n > 0").groupBy(*same)
        .agg(F.min(F.struct("doc", "checksum")).alias("one"), F.min("doc").alias("least"), F.first("bands").alias("bands"))
        .select(F.monotonically_increasing_id().alias("node"), "one.*", "least", *same, "bands"))
    banded = classes.select("node", F.posexplode("bands").alias("slot", "value"))
    shared = banded.groupBy("slot", "value").agg(F.count("*").alias("size")).where("size > 1")
    met = materialize(banded.join(shared, ["slot", "value"]))
    central = met.groupBy("node").agg(F.sum("size").alias("met"))
    leads = (met.join(central, "node").groupBy("slot", "value")
             .agg(F.max(F.struct("met", F.xxhash64("node"), "node"))["node"].alias("lead")))
    led = materialize(met.join(leads, ["slot", "value"]).where("node <> lead").select("lead", "node").distinct())
    stars = materialize(_apart_from_lead(led, classes, docs, key, text))

    grouped = connected_components(_links(stars, similarity))
    least = (grouped.join(classes.select("node", "least"), "node")
             .groupBy("component").agg(F.min("least").alias("component_id")))
    of_class = (classes.join(grouped.join(least, "component"), "node", "left")
                .select(*same, F.coalesce("component", "node").alias("group"), F.coalesce("component_id", "least").alias("component_id")))
    return (sketched.join(of_class, same, "left")
            .select("doc", "checksum", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id"), "group"))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: int = 85) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the least key, unchanged.

    A group without any key keeps one document too, and so do rows repeated with one key and
    text. Texts without words are no copies of anything, so all of them stay. An empty table
    stays empty.
    """
    found = materialize(near_duplicates(docs, key, text, similarity).where("n_shingles > 0").select("doc", "checksum", "group"))
    first = F.min(F.struct(F.col("doc").isNull(), "doc", "checksum")).alias("first")
    kept = found.groupBy("group").agg(first).select("group", F.col("first.doc").alias("kept"), F.col("first.checksum").alias("kept_sum"))
    is_kept = F.col("doc").eqNullSafe(F.col("kept")) & (F.col("checksum") == F.col("kept_sum"))
    judged = found.join(kept, "group").groupBy("doc", "checksum").agg(F.bool_and(is_kept).alias("stays"), F.count("*").alias("rows"))
    judged = materialize(judged.where("NOT stays OR rows > 1").select(F.col("doc").alias("__doc"), F.col("checksum").alias("__sum"), "stays"))
    same = F.col(key).eqNullSafe(F.col("__doc")) & (F.xxhash64(text) == F.col("__sum"))
    repeated = judged.where("stays").drop("stays")
    rest = docs.join(judged.drop("stays"), same, "left_anti")
    if repeated.isEmpty():
        return rest
    return rest.unionByName(docs.join(repeated, same).dropDuplicates(["__doc", "__sum"]).select(*docs.columns))
