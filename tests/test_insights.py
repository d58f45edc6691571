"""Learned and scored views: held-out accuracy, built inputs and brute force."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import functions as F

from ledgerwise.operators import clusters as C
from ledgerwise.operators import insights
from ledgerwise.plans import jobs


def test_cause_classifier_beats_the_majority_class(spark, small_dir):
    plan = jobs.plan_for(spark, small_dir)
    _, labelled, _ = jobs.cause_training_set(plan)
    train, test = insights.split_by_key(labelled)
    model = insights.cause_model().fit(train)
    scored = model.transform(test).select("label", "prediction").collect()
    assert scored
    accuracy = sum(r["label"] == r["prediction"] for r in scored) / len(scored)
    majority = max(train.groupBy("cause").count().collect(), key=lambda r: r["count"])["cause"]
    baseline = sum(1 for r in test.select("cause").collect() if r["cause"] == majority) / len(scored)
    assert accuracy >= baseline


def test_cause_predictions_cover_unreviewed_mismatches(spark, tiny_dir):
    out = jobs.mismatch_cause_classifier(spark, tiny_dir)
    reviewed = {r["matchkey"] for r in jobs.read_tables(spark, tiny_dir).review_notes.collect()}
    rows = out.collect()
    assert all(r["Concat_Key"] not in reviewed for r in rows)
    assert all(0.0 <= r["confidence"] <= 1.0 for r in rows)


def test_provider_identities(spark):
    # Made-up provider spellings: order, case, titles and accents differ.
    names = ["Dr. Hester Székely", "SZEKELY, HESTER", "hester szekely MD", "Ilvo Székely", "Ilvo  Szekely "]
    detail = spark.createDataFrame([("sys_a", n) for n in names] + [("sys_a", names[0])],
                                   "source_system string, DBPracticeName string")
    out = {r["spelling"]: r for r in insights.provider_name_normalization(detail).collect()}
    assert {out[n]["provider_key"] for n in names[:3]} == {"hester szekely"}
    assert {out[n]["provider_key"] for n in names[3:]} == {"ilvo szekely"}
    assert out["SZEKELY, HESTER"]["canonical_name"] == "Dr. Hester Székely"


def test_header_suggestions(spark):
    # Made-up file headers: one near-miss spelling and one unrelated column.
    headers = spark.createDataFrame([(1, "sys_a", "practitioner  name"), (1, "sys_a", "cpt code"),
                                     (1, "sys_a", "payments")], "file_id long, source_system string, normalized string")
    mapped = spark.createDataFrame([(1, "sys_a", "Payments", "MTDpayments")],
                                   "file_id long, source_system string, header string, target_column string")
    spec = spark.createDataFrame([("sys_a", "practitioner name", "DBPracticeName"), ("sys_a", "payments", "MTDpayments")],
                                 "system_code string, normalized string, target_column string")
    out = {r["header"]: r for r in insights.header_mapping_suggestions(headers, mapped, spec).collect()}
    assert set(out) == {"practitioner  name", "cpt code"}
    assert out["practitioner  name"]["suggested_target"] == "DBPracticeName"
    assert out["cpt code"]["suggested_target"] is None


def test_anomaly_scores_flag_an_outlier(spark):
    # Made-up report rows: one practice steady at 1% except one month at 90%.
    rows = [("sys_a", "P", f"2024-{m:02d}", m, 100.0, 1.0) for m in range(1, 10)]
    rows.append(("sys_a", "P", "2024-10", 10, 100.0, 90.0))
    report = spark.createDataFrame(rows, "source_system string, practice string, period string, entry_id long, "
                                         "MTDcharges double, EngageDiffCharges double").withColumn(
        "has_ledger_row", F.lit(True))
    flagged = {r["period"] for r in insights.variance_anomaly_scores(report).where("flagged").collect()}
    assert flagged == {"2024-10"}


def test_months_without_exported_charges_are_scored(spark):
    # Made-up report rows: a steady practice, a month missing from the export and one without any charges.
    rows = [("sys_a", "P", f"2024-{m:02d}", m, 100.0, m / 10) for m in range(1, 10)]
    rows += [("sys_a", "P", "2024-10", 10, 0.0, -250.0), ("sys_a", "P", "2024-11", 11, 0.0, 0.0)]
    report = spark.createDataFrame(rows, "source_system string, practice string, period string, entry_id long, "
                                         "MTDcharges double, EngageDiffCharges double").withColumn(
        "has_ledger_row", F.lit(True))
    found = {r["period"]: r for r in insights.variance_anomaly_scores(report).collect()}
    assert len(found) == 11 and {p for p, r in found.items() if r["flagged"]} == {"2024-10"}
    assert found["2024-10"]["signed_perc"] == -100 and found["2024-11"]["signed_perc"] == 0


def _form(s):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", s).lower()).strip()


def test_key_repair_matches_brute_force(spark, small_dir):
    plan = jobs.plan_for(spark, small_dir)
    groups = {r["name"]: r["cluster"] for r in
              C.practice_name_clusters(plan.scanned.select("practice"), plan.tables.ledger_entries).collect()}
    keyed = [(r["source_system"], r["practice"], r["period"], r["Concat_Key"]) for r in plan.keyed.collect()]
    keys = {k for *_, k in keyed}
    pattern = re.compile(C.KEY_PATTERN)
    expected = set()
    for e in plan.tables.ledger_entries.collect():
        key = e["matchkey"]
        if key is None or key in keys or not pattern.match(key):
            continue
        name, label = pattern.match(key).group(1), pattern.match(key).group(2)
        for system, practice, period, concat in keyed:
            if period == label and groups.get(practice) == groups.get(name):
                expected.add((e["entry_id"], key, system, concat))
    got = {tuple(r) for r in jobs.ledger_key_repair(spark, small_dir).collect()}
    assert got == expected


def test_provider_totals_merge_spellings(spark):
    # Made-up detail rows: two spellings of one provider and a row with no provider.
    detail = spark.createDataFrame(
        [("sys_a", "P", "2024-03", "Dr. Hester Székely", 10.0), ("sys_a", "P", "2024-03", "SZEKELY, HESTER", 5.0),
         ("sys_a", "P", "2024-03", None, 1.0)],
        "source_system string, practice string, period string, DBPracticeName string, MTDcharges double")
    out = {r["provider_key"]: r for r in insights.provider_totals_by_identity(detail).collect()}
    assert float(out["hester szekely"]["MTDcharges"]) == 15.0 and out["hester szekely"]["spellings"] == 2
    assert float(out[None]["MTDcharges"]) == 1.0
