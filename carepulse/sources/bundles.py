"""Landed FHIR bundles: readability, one row per kept resource, scoping and counts.

A bundle is JSON text ``{"entry": [{"resource": {...}}, ...]}``. Everything
here is a Spark JSON expression evaluated per row, so bundles are parsed on
the executors in parallel and one unreadable bundle only affects its own row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse import rules
from carepulse.functions import clean, parse_date, strip_patient_prefix

#: Key of an object that is set behind each bundle, to see that the bundle ends where its object does.
END = "carepulse:end"
# Every entry is parsed on its own, so an odd one does not cost the others of its bundle.
BUNDLE_SCHEMA = f"array<struct<entry: array<string>, `{END}`: boolean>>"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
ENTRY_SCHEMA = "struct<resource: string>"
RESOURCE_HEAD_SCHEMA = "struct<resourceType: string, id: string>"

RESOURCE_COLUMNS = ("bundle_id", "received_at", "position", "resource_type", "resource_id",
                    "resource")


def bundle_entries(bundle: Column) -> Column:
    """The JSON texts of the bundle's entries, from a single parse; NULL when it is unreadable.

    A readable bundle is one JSON object and nothing else. Truncated or otherwise invalid JSON, HTML,
    arrays, NULL, and an object with anything behind it are not. An object without a list of entries
    has an empty one.
    """
    closed = F.concat(F.lit("["), bundle, F.lit(f',{{"{END}":true}}]'))
    parsed = F.from_json(closed, BUNDLE_SCHEMA, STRICT)

    def entries(items: Column) -> Column:
        first, last = F.get(items, F.lit(0)), F.get(items, F.lit(1))
        whole = (F.size(items) == 2) & first.isNotNull() & last.getField(END)
        return F.when(whole, F.coalesce(first.getField("entry"), F.array().cast("array<string>")))

    # A function of one value, so that the text is not parsed again for each use of it.
    return F.element_at(F.transform(F.array(parsed), entries), 1)


def open_bundles(bundles: DataFrame) -> DataFrame:
    """``bundles`` with their ``entries``; NULL marks an unreadable bundle."""
    return bundles.withColumn("entries", bundle_entries(F.col("bundle")))


def split_bad_bundles(bundles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readable, rejected): together they are the input rows, repeats included."""
    opened = open_bundles(bundles)
    return (opened.where("entries IS NOT NULL").drop("entries"),
            opened.where("entries IS NULL").drop("entries"))


def explode_bundles(bundles: DataFrame, types: Iterable[str] = rules.RESOURCE_TYPES,
                    keep: Iterable[str] = ()) -> DataFrame:
    """One row per kept resource of every readable bundle, with its 0-based entry position.

    Duplicates stay: a bundle delivered twice gives its rows twice, and a
    resource repeated in ``entry`` gives two rows. Unreadable bundles,
    bundles without ``entry`` and entries without a resource give no rows.
    ``keep`` names further columns of the bundle row to carry along.
    """
    return explode_entries(open_bundles(bundles), types, keep)


def explode_entries(opened: DataFrame, types: Iterable[str] = rules.RESOURCE_TYPES,
                    keep: Iterable[str] = ()) -> DataFrame:
    """:func:`explode_bundles` of bundles that :func:`open_bundles` has parsed already."""
    keep = tuple(keep)
    # An outer explode, whose row without an entry is dropped below: for a plain one Spark adds a
    # filter on the entries, which would parse the bundle again.
    entries = opened.select("bundle_id", "received_at", *keep,
                            F.posexplode_outer("entries").alias("position", "entry"))
    entries = entries.select("bundle_id", "received_at", *keep, "position",
                             F.from_json("entry", ENTRY_SCHEMA).alias("e"))
    head = F.from_json(F.col("e.resource"), RESOURCE_HEAD_SCHEMA)
    rows = entries.select(
        "bundle_id", "received_at", F.col("position").cast("int").alias("position"),
        head.getField("resourceType").alias("resource_type"),
        head.getField("id").alias("resource_id"),
        F.col("e.resource").alias("resource"), *keep)
    return rows.where(F.col("resource").isNotNull()
                      & F.col("resource_type").isin(*list(types)))


def type_counts(entries: Column, types: Iterable[str] = rules.RESOURCE_TYPES) -> list[Column]:
    """Per-row counts of entry resources of each type, 0 for an unreadable bundle (no explode)."""
    found = F.transform(entries, lambda e: F.get_json_object(e, "$.resource.resourceType"))

    def count(wanted: str) -> Column:
        n = F.size(F.filter(found, lambda t: t == wanted)).cast("bigint")
        return F.when(entries.isNotNull(), n).otherwise(F.lit(0).cast("bigint"))

    return [count(t) for t in types]


# The fields scoping needs from any kept resource.
_SCOPE_SCHEMA = ("struct<id: string, subject: struct<reference: string>, "
                 "onsetDateTime: string, onsetPeriod: struct<start: string>, "
                 "effectiveDateTime: string, period: struct<start: string>, authoredOn: string>")


def resource_patient(resource_type: Column, r: Column) -> Column:
    """The patient a resource belongs to: a Patient's id, else its subject reference."""
    return F.when(resource_type == "Patient", r.getField("id")).otherwise(
        strip_patient_prefix(r.getField("subject").getField("reference")))


def resource_date_text(resource_type: Column, r: Column) -> Column:
    """Clinical date text of a resource by type; NULL for patients."""
    onset = F.coalesce(F.nullif(r.getField("onsetDateTime"), F.lit("")),
                       r.getField("onsetPeriod").getField("start"))
    return (F.when(resource_type == "Condition", onset)
            .when(resource_type == "Observation", r.getField("effectiveDateTime"))
            .when(resource_type == "Encounter", r.getField("period").getField("start"))
            .when(resource_type == "MedicationRequest", r.getField("authoredOn")))


def requested_ids(patient_list: DataFrame) -> DataFrame:
    """Distinct trimmed, non-blank requested patient IDs (case kept)."""
    return (patient_list.select(clean(F.col("patient_id")).alias("patient_key"))
            .where(F.col("patient_key").isNotNull()).distinct())


def scope_resources(resources: DataFrame, patient_list: DataFrame,
                    types: Iterable[str] = rules.RESOURCE_TYPES,
                    date_from: dt.date | None = None, date_to: dt.date | None = None
                    ) -> DataFrame:
    """Resources of requested patients and types whose clinical date lies in the range.

    Bounds are inclusive. Patients, undated resources and dates that do not
    parse always pass the date test. The patient list is joined as a semi
    join, so a repeated list entry never repeats a resource; Spark broadcasts
    the list only when its measured size is under the broadcast threshold.
    """
    r = F.from_json(F.col("resource"), _SCOPE_SCHEMA)
    typed = resources.where(F.col("resource_type").isin(*list(types))).select(
        *RESOURCE_COLUMNS,
        resource_patient(F.col("resource_type"), r).alias("patient_key"),
        parse_date(resource_date_text(F.col("resource_type"), r)).alias("_date"))
    date_ok = F.col("_date").isNull()
    in_range = F.lit(True)
    if date_from is not None:
        in_range = in_range & (F.col("_date") >= F.lit(date_from))
    if date_to is not None:
        in_range = in_range & (F.col("_date") <= F.lit(date_to))
    dated = typed.where(date_ok | in_range)
    return dated.join(requested_ids(patient_list), "patient_key", "left_semi").select(
        *RESOURCE_COLUMNS)


def resource_counts(resources: DataFrame) -> DataFrame:
    """Resources per (bundle row, type), plus one total row per type with NULL bundle keys."""
    sets = [["bundle_id", "received_at", "resource_type"], ["resource_type"]]
    counted = resources.groupingSets(sets, "bundle_id", "received_at", "resource_type").agg(
        F.count(F.lit(1)).alias("n"), F.grouping("bundle_id").alias("_total"))
    return counted.select(
        F.when(F.col("_total") == 0, F.col("bundle_id")).alias("bundle_id"),
        F.when(F.col("_total") == 0, F.col("received_at")).alias("received_at"),
        "resource_type", "n")


def consolidated_bundles(bundles: DataFrame) -> DataFrame:
    """One collection bundle per patient, holding each delivered resource once.

    Of the versions of a resource (same type and id) the one received last
    stays, and within one delivery the one furthest down. Resources without
    an id cannot be matched, so all of them stay.

    The versions are reduced before the rest of a patient's resources meet in
    one row, which is as large as the bundle that it returns.
    """
    resources = explode_bundles(bundles, keep=["patient_id"])
    newest = F.max_by("resource", F.struct("received_at", "position"))
    no_id = F.col("resource_id").isNull()
    versions = resources.groupBy("patient_id", "resource_type", "resource_id").agg(
        F.count("*").alias("n"), newest.alias("newest"),
        F.collect_list(F.when(no_id, F.col("resource"))).alias("unmatched"))
    ref = F.concat("resource_type", F.lit("/"), "resource_id")
    patients = versions.groupBy("patient_id").agg(
        F.sum("n").alias("n_delivered"),
        F.flatten(F.collect_list(F.when(no_id, F.col("unmatched"))
                                 .otherwise(F.array("newest")))).alias("kept"),
        F.sort_array(F.collect_list(ref)).alias("resource_refs"))
    n_resources = F.size("kept").cast("bigint")
    entries = F.array_join(F.transform("kept", lambda r: F.concat(
        F.lit('{"resource":'), r, F.lit("}"))), ",")
    return patients.select(
        "patient_id", "n_delivered", n_resources.alias("n_resources"), "resource_refs",
        F.concat(F.lit('{"resourceType":"Bundle","type":"collection","total":'),
                 n_resources.cast("string"), F.lit(',"entry":['), entries, F.lit("]}"))
        .alias("bundle"))
