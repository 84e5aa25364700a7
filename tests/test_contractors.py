"""Contractor analyses against brute force over whole tables."""

import itertools
import math
import os
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest

from compare import data_dir
from spendlens import jobs
from spendlens.plans import contractors
from spendlens.plans.contractors import names_that_meet, code_combinations, contractor_network_rank
from spendlens.schema import AGENCY, NAICS, PSC, RECIPIENT_UEI
from spendlens.session import materialized

FOLDERS = ["sf0.01", "odd"]


def downloads(folder) -> pd.DataFrame:
    return pd.concat([pd.read_parquet(os.path.join(data_dir(), folder, f"{n}_extract.parquet")) for n in ("naics", "psc")])


def pieces(name: str) -> frozenset:
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in name.lower())
    kept = " ".join(kept.split())
    return frozenset(kept[i : i + 3] for i in range(max(len(kept) - 2, 1))) if kept else frozenset()


@pytest.mark.parametrize("folder", FOLDERS)
def test_missing_recipient_ids(spark, folder):
    rows = downloads(folder)
    known = defaultdict(set)
    for uei, name in rows[["recipient_uei", "recipient_name"]].dropna().drop_duplicates().itertuples(index=False):
        known[pieces(name)].add(uei)

    def best(name):
        wanted = pieces(name) if isinstance(name, str) else frozenset()
        scores = defaultdict(float)
        for have, ids in known.items():
            score = len(wanted & have) / len(wanted | have) if wanted and have else 0
            for uei in ids if score >= 0.7 else ():
                scores[uei] = max(scores[uei], score)
        top = max(scores.values(), default=None)
        ids = sorted(u for u, s in scores.items() if s == top)
        return (ids[0] if ids else None, top, len(ids))

    found = jobs.recipient_id_suggestions(spark, os.path.join(data_dir(), folder)).collect()
    latest = rows.groupby("contract_transaction_unique_key")["last_modified_date"].transform("max") == rows["last_modified_date"]
    unknown = rows[latest & rows["recipient_uei"].isna()]
    keys = set(unknown["contract_transaction_unique_key"])
    certain = keys - set(rows[latest & rows["recipient_uei"].notna()]["contract_transaction_unique_key"])
    assert certain <= {r[0] for r in found} <= keys and len({r[0] for r in found}) == len(found) > 0
    expected = {name: best(name) for name in {r["recipient_name"] for r in found}}
    assert all(tuple(r)[2:] == expected[r["recipient_name"]] for r in found)
    assert any(r["suggested_uei"] for r in found)


@pytest.mark.parametrize("folder", FOLDERS)
def test_network_scores_solve_their_equation(spark, folder):
    found = {r["contractor_uei"]: (r["score"], r["partners"]) for r in jobs.contractor_network_rank(spark, os.path.join(data_dir(), folder)).collect()}
    subs = pd.read_parquet(os.path.join(data_dir(), folder, "subawards.parquet")).drop_duplicates()
    weights = defaultdict(float)
    for prime, sub, amount in subs[["prime_awardee_uei", "subawardee_uei", "subaward_amount"]].itertuples(index=False):
        if isinstance(prime, str) and isinstance(sub, str) and prime != sub:
            weights[min(prime, sub), max(prime, sub)] += amount if math.isfinite(amount) else 0
    partners = defaultdict(dict)
    for (a, b), weight in weights.items():
        if weight > 0:
            partners[a][b] = partners[b][a] = weight
    assert {k: v[1] for k, v in found.items()} == {k: len(v) for k, v in partners.items()}
    assert math.isclose(sum(s for s, _ in found.values()), 1, rel_tol=1e-6)
    for a, near in partners.items():
        given = sum(found[b][0] * w / sum(partners[b].values()) for b, w in near.items())
        assert math.isclose(found[a][0], 0.15 / len(found) + 0.85 * given, rel_tol=5e-4)


def test_network_of_one_prime_with_two_subcontractors(spark):
    rows = [("p", "a", 5.0), ("p", "b", 5.0), ("p", "b", 5.0), ("p", "p", 9.0), (None, "a", 9.0), ("a", "b", -1.0), ("c", "a", float("nan"))]
    schema = "prime_awardee_uei string, subawardee_uei string, subaward_amount double"
    found = [(r[0], round(r[1], 4), r[2]) for r in contractor_network_rank(spark.createDataFrame(rows, schema)).collect()]
    assert found == [("p", 0.4865, 2), ("a", 0.2568, 1), ("b", 0.2568, 1)]
    assert contractor_network_rank(spark.createDataFrame([], schema)).count() == 0


def test_network_scores_settle_in_few_steps(spark, monkeypatch):
    written = []
    monkeypatch.setattr(contractors, "materialized", lambda df, name: written.append(name) or materialized(df, name))
    rows = [(f"p{i}", f"s{j}", 10.0 ** (i * j % 7)) for i in range(20) for j in range(i, 200, i + 1)]
    found = contractor_network_rank(spark.createDataFrame(rows, "prime_awardee_uei string, subawardee_uei string, subaward_amount double"))
    assert math.isclose(sum(r["score"] for r in found.collect()), 1, rel_tol=1e-9)
    assert written.count("scores") * contractors.STEPS <= 48


def code_sets(rows, support) -> list[tuple]:
    baskets = defaultdict(set)
    for uei, agency, naics, psc in rows:
        if uei is not None and agency is not None:
            baskets[uei, agency] |= {f"naics:{naics.removesuffix('.0')}"} if naics is not None else set()
            baskets[uei, agency] |= {f"psc:{psc}"} if psc is not None else set()
    baskets = [b for b in baskets.values() if b]
    counts = Counter(s for b in baskets for n in range(1, len(b) + 1) for s in itertools.combinations(sorted(b), n))
    found = []
    for codes, n in counts.items():
        if len(codes) > 1 and n >= support * len(baskets):
            for further in codes:
                rest = tuple(c for c in codes if c != further)
                found.append((", ".join(rest), further, n, round(n / len(baskets), 9), round(n / counts[rest], 9)))
    return sorted(found)


def test_code_combinations_of_small_baskets(spark):
    codes = ["1.0", "1", "2", None]
    rows = [(f"u{i % 7}", f"a{i % 3}" if i % 11 else None, codes[i % 4], f"P{i * i % 5}" if i % 6 else None) for i in range(40)] + [(None, "a", "1", "P1"), ("u9", "a0", None, None)]
    table = spark.createDataFrame(rows, f"{RECIPIENT_UEI} string, {AGENCY} string, {NAICS} string, {PSC} string")
    for support in (0.05, 0.2, 0.5):
        found = [(*r[:3], round(r[3], 9), round(r[4], 9)) for r in map(tuple, code_combinations(table, support).collect())]
        assert sorted(found) == code_sets(rows, support)


@pytest.mark.parametrize("folder", FOLDERS)
def test_code_combinations_of_the_downloads(spark, folder):
    rows = downloads(folder)
    rows = rows[rows[RECIPIENT_UEI].notna() & rows[AGENCY].notna()]
    codes = pd.concat([
        rows.assign(code="naics:" + rows[NAICS].str.removesuffix(".0")),
        rows.assign(code="psc:" + rows[PSC]),
    ]).dropna(subset=["code"]).groupby([RECIPIENT_UEI, AGENCY])["code"].agg(frozenset)
    found = jobs.code_combinations(spark, os.path.join(data_dir(), folder)).collect()
    assert len({(r["codes"], r["further_code"]) for r in found}) == len(found) > 0
    for r in found[:: max(1, len(found) // 40)]:
        given = frozenset(r["codes"].split(", "))
        holding = [c for c in codes if given <= c]
        both = sum(r["further_code"] in c for c in holding)
        assert (r["baskets"], r["support"]) == (both, both / len(codes)) and both * 100 >= len(codes)
        assert math.isclose(r["confidence"], both / len(holding))
    singles = Counter(pair for c in codes for pair in itertools.permutations(c, 2))
    assert {p for p, n in singles.items() if n * 100 >= len(codes)} == {(r["codes"], r["further_code"]) for r in found if "," not in r["codes"]}


def test_names_meet_only_where_enough_pieces_can_follow(spark):
    rows = [("a", 0, 10, 0, "xyz"), ("b", 1, 10, 1, "xyz"), ("c", 1, 10, 2, "xyz"), ("d", 1, 14, 0, "xyz"), ("e", 1, 15, 0, "xyz")]
    rare = spark.createDataFrame(rows, "name string, side int, size int, at int, piece string")
    # Of 10 pieces each, 9 shared are 9 / 11; 8 shared are only 8 / 12.
    assert {tuple(r) for r in names_that_meet(rare, 70).collect()} == {("a", "b"), ("a", "d")}
