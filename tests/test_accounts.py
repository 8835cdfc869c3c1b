"""Login ids against the sequential probing rule, run one passenger at a time."""

import hashlib
import random
import re

import pytest
from pyspark.sql.group import GroupedData

from railbook import entrypoints as E
from railbook.operators import accounts
from railbook.operators.accounts import login_accounts, login_ids
from railbook.sources.tables import load_tables
from tests.conftest import data_dir


def model_login_ids(passengers):
    taken, out = set(), {}
    for srl, name, pid in sorted(passengers):
        if name is None or pid is None:
            continue
        first, _, rest = name.partition(" ")
        base = (re.sub(r"[^A-Za-z0-9]", "", first) + "_" +
                re.sub(r"[^A-Za-z0-9_]", "", rest.replace(" ", "_"))).lower()
        login, k = base, 0
        while login in taken:
            k += 1
            login = f"{base}{k}"
        taken.add(login)
        out[srl] = login
    return out


def test_login_ids_match_the_sequential_rule(spark):
    for table_set in ("sf0.01", "odd"):
        pax = load_tables(spark, data_dir(table_set))["passengers"]
        rows = [(r["srl_no"], r["pax_name"], r["passenger_id"]) for r in pax.collect()]
        got = {r["srl_no"]: r["login_id"] for r in login_ids(pax).collect()}
        assert got == model_login_ids(rows)


@pytest.mark.parametrize("common", ["Ann Lee", "Ann Lee1", "\u738b"])
def test_common_names_with_clashing_ones_are_not_gathered(spark, monkeypatch, common):
    monkeypatch.setattr(accounts, "BUCKET", 50, raising=False)
    gathered, apply = [], GroupedData.applyInPandas

    def counted(self, *args):
        gathered.append(self._df.count())
        return apply(self, *args)

    monkeypatch.setattr(GroupedData, "applyInPandas", counted)
    rng = random.Random(7)
    others = ["Ann Lee", "Ann Lee1", "Ann Lee2", "Ann Lee01", "Ann Lee11", "Ann Lee12", "Ann Lee300", "\u738b", "\u738b 1", "\u738b 25"] * 4
    others += ["Ann Lee" + "9" * 30]
    names = [common] * 400 + others
    rng.shuffle(names)
    rows = [(i * 9_001, name, f"P{i}") for i, name in enumerate(names)]
    pax = spark.createDataFrame(rows, "srl_no long, pax_name string, passenger_id string")
    assert {r["srl_no"]: r["login_id"] for r in login_ids(pax).collect()} == model_login_ids(rows)
    assert sum(gathered) <= len(others)


def test_every_passenger_with_a_login_has_an_account(spark):
    # Made-up secrets for the test; the second passenger has none.
    ids = "srl_no long, pax_name string, passenger_id string"
    pax = spark.createDataFrame([(1, "Ann Lee", "A"), (2, "Ann Lee", "B"), (3, None, "C")], ids)
    secrets = spark.createDataFrame([(1, " p\u00e4ss "), (3, "unused")], "srl_no long, secret string")
    got = {r["passenger_id"]: (r["login_id"], r["password"]) for r in login_accounts(pax, secrets).collect()}
    assert got == {"A": ("ann_lee", hashlib.sha256(" p\u00e4ss ".encode()).hexdigest()), "B": ("ann_lee1", None)}


def test_party_sizes_give_one_row_per_traveller(spark):
    tables = load_tables(spark, data_dir("odd"))
    known = {r["pnr_no"] for r in tables["tickets"].select("pnr_no").collect()}
    want = sum(r["party_size"] for r in tables["party_sizes"].collect() if r["pnr_no"] in known and (r["party_size"] or 0) > 0)
    rows = E.expand_party(spark, data_dir("odd")).collect()
    assert len(rows) == len({r["passenger_id"] for r in rows}) == want


def test_names_are_grouped_once_for_all_stages(spark):
    pax = load_tables(spark, data_dir("sf0.001"))["passengers"]
    plan = login_ids(pax)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") <= 4  # reads of the table that are left when the DataFrame is built
