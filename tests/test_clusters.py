"""Name clusters against a brute-force union of all pairs, on names built here."""

from __future__ import annotations

import re
import unicodedata
from itertools import combinations

from ledgerwise.operators.clusters import practice_name_clusters

# Made-up practice names: spelling variants one edit apart, chains, accents in
# composed and decomposed form, inner double spaces, case and unrelated names.
FOLDERS = ["Harbor Dental", "Harbour Dental", "Harbours Dental", "harbor  dental",
           "Clínica Sol", "Clínica Sol", "Clinica Sol", "North Eye", "Ab", "Ac", "Bc", "Zed Clinic"]
LEDGER_KEYS = ["Harbor Dentl_2024-03", "North Eye _2024-04", "Zed Clinic_March_2024", "no label key", None]


def _form(s):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", s).lower()).strip()


def _one_edit(a, b):
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long_ = (a, b) if len(a) < len(b) else (b, a)
    return any(long_[:i] + long_[i + 1:] == short for i in range(len(long_)))


def test_long_chains_are_one_cluster(spark):
    # Made-up names, each one edit from the next.
    chain = ["a" * i + "b" * (130 - i) for i in range(131)]
    folders = spark.createDataFrame([(n,) for n in [*chain, "apart"]], "practice string")
    ledger = spark.createDataFrame([], "matchkey string")
    found = {r["name"]: r["cluster"] for r in practice_name_clusters(folders, ledger).collect()}
    assert found == {n: min(chain) for n in chain} | {"apart": "apart"}


def test_clusters_match_brute_force(spark):
    folders = spark.createDataFrame([(n,) for n in FOLDERS], "practice string")
    ledger = spark.createDataFrame([(k,) for k in LEDGER_KEYS], "matchkey string")
    got = {r["name"]: r["cluster"] for r in practice_name_clusters(folders, ledger).collect()}
    names = sorted(set(FOLDERS) | {"Harbor Dentl", "North Eye ", "Zed Clinic"})
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in combinations(names, 2):
        if _one_edit(_form(a), _form(b)):
            parent[find(a)] = find(b)
    groups = {}
    for n in names:
        groups.setdefault(find(n), []).append(n)
    expected = {n: min(g) for g in groups.values() for n in g}
    assert got == expected
    assert got["Harbours Dental"] == got["Harbor Dental"]      # linked through a chain
    assert got["Clínica Sol"] == got["Clínica Sol"]      # two Unicode spellings
