"""Reports on sequences and investigations match their SQL forms on generated, odd and made-up tables."""

import datetime as dt
import itertools
import random

import pytest

from paystar.operators import investigations


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Made-up payments of few cards within few hours, with ties in time, NULLs and fixes at payment times."""
    pick = random.Random(4)
    start = dt.datetime(2023, 5, 31, 22)
    times = [None, *(start + dt.timedelta(minutes=pick.randrange(9) * 20, days=pick.choice([0, 0, 1, 40])) for _ in range(30))]
    rows = [
        (f"T{i}", pick.choice([None, "c1", "c1", "c2"]), pick.choice(["b1", "b2", None, "b9"]), pick.choice(times), pick.choice([None, 15, 20]),
         pick.choice([None, True, True, False]), pick.choice(["1, 2", "2,3 ,9", "", None, "3"]), pick.choice([None, "u1", "u1", "u2"]),
         pick.choice([None, 10.0, 10.5, 829.9]), pick.choice([4.0, 4.0, 60.0, None]), start + dt.timedelta(days=pick.randrange(3)))
        for i in [*range(300), *range(20)]
    ]
    at = str(tmp_path_factory.mktemp("crowded"))
    tables = {
        "payments": (rows, "transaction_id string, card_id string, business_id string, ts timestamp_ntz, amount int, declined boolean, "
                     "product_ids string, user_id string, lat float, longitude float, received_at timestamp_ntz"),
        "cards": ([("c1", "I0"), ("c2", None), ("c3", "I3")], "card_id string, iban string"),
        "card_fixes": ([(i, c, f"F{i}", t) for i, (c, t) in enumerate(itertools.product(["c1", "c1", "c2", "cx"], times[1:9]))],
                       "fix_id long, card_id string, iban string, fixed_at timestamp_ntz"),
        "companies": ([("b1",), ("b2",), ("b3",)], "company_id string"),
        "products": ([("1",), ("2",), ("3",), ("3",)], "product_id string"),
    }
    for name, (data, schema) in tables.items():
        df = spark.createDataFrame(data, schema)
        df = df.withColumn("amount", df["amount"].cast("decimal(10,2)")) if name == "payments" else df
        df.coalesce(1).write.parquet(f"{at}/{name}.parquet")
    return at


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_duplicate_cardholders_match_comparing_all(spark, most):
    """Made-up people of one birth date whose names differ by a few letters."""
    pick = random.Random(most)
    rows = [(str(i), "".join(pick.choices("abé", k=pick.randrange(0, 6))), "".join(pick.choices("xy ", k=pick.randrange(1, 5))), "Mar 2, 1990", None, " ") for i in range(60)]
    rows += [("61", "ANNA ", "Byron", None, "A@b.c", None), ("62", " anna", "Byrne", None, " a@B.C\t", None), ("63", None, "Byron", None, "a@b.c", None)]
    people = spark.createDataFrame(rows, "user_id string, name string, surname string, birth_date string, email string, phone string")
    full = {r[0]: f"{r[1].strip().lower()} {r[2].strip().lower()}" for r in rows if r[1] and r[1].strip() and r[2].strip()}
    together = [(a, b) for a, b in itertools.combinations(sorted(full), 2) if (int(a) > 60) == (int(b) > 60)]
    want = {(a, b, edits(full[a], full[b])) for a, b in together if edits(full[a], full[b]) <= most}
    assert {tuple(r) for r in investigations.duplicate_cardholders(people, most).collect()} == want
    assert {tuple(r) for r in investigations.duplicate_cardholders(people, most, few=5).collect()} == want


def test_parts_of_names_are_not_sent_to_every_executor(spark):
    """A name has over 200 parts, which Spark takes for one row when it chooses a join."""
    people = spark.createDataFrame(
        [(str(i), "Anna", "Byron", "Mar 2, 1990", None, None) for i in range(9)],
        "user_id string, name string, surname string, birth_date string, email string, phone string")
    found = investigations.duplicate_cardholders(people)
    plan = found._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [" in line and "part#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
    assert found.count() == 36
