"""Customer versions and late overwrites against step-by-step replays of small feeds."""

from __future__ import annotations

import datetime as dt
import random

from tallyhouse.plans.history import customer_history, late_change_overwrites

COLUMNS = ["c_custkey", "c_name", "c_address", "c_nationkey", "c_phone", "c_acctbal", "c_mktsegment", "c_comment"]
CUSTOMER = "c_custkey long, c_name string, c_address string, c_nationkey long, c_phone string, c_acctbal decimal(12,2), c_mktsegment string, c_comment string"
CHANGES = CUSTOMER.replace("(12,2)", "(15,2)") + ", ingestion_time timestamp_ntz, file_name string, action string"
START = dt.datetime(2026, 6, 1)


def _row(key, name):
    return (key, name, None, None, None, None, None, None)


def _history(customers, changes):
    """Versions as (key, number, name, from, to), by applying one change after the other."""
    done, opened = [], {c[0]: (c[1], None) for c in customers}
    number = dict.fromkeys(opened, 1)

    def close(key, time):
        if key in opened:
            name, since = opened.pop(key)
            done.append((key, number[key], name, since, time))

    best = {}
    for c in changes:
        key, name, time, file, action = c[0], c[1], *c[8:]
        rank = (action == "INSERT", file, name is not None, name or "")
        if key is not None and rank > best.get((time, key), ((False, ""), None))[0]:
            best[time, key] = (rank, name, action)
    for (time, key), (_, name, action) in sorted(best.items()):
        if action == "DELETE":
            close(key, time)
        elif key not in opened or opened[key][0] != name:
            close(key, time)
            number[key] = number.get(key, 0) + 1
            opened[key] = (name, time)
    for key in list(opened):
        close(key, None)
    return sorted(done, key=repr)


def test_versions_equal_a_replay_also_for_a_customer_with_thousands_of_changes(spark):
    rng = random.Random(3)
    customers = [_row(k, rng.choice(["a", None])) for k in range(30)]
    changes = []
    for i in range(6000):
        key = 7 if i % 2 else rng.choice([None, *range(45)])
        time = START + dt.timedelta(minutes=rng.randrange(2500 if key == 7 else 12))
        changes.append((*_row(key, rng.choice(["a", "b", "B", "", None])), time, rng.choice(["f1", "f2"]), rng.choice(["INSERT", "INSERT", "DELETE"])))
    changes += changes[:500]
    found = customer_history(spark.createDataFrame(customers, CUSTOMER), spark.createDataFrame(changes, CHANGES).repartition(5)).collect()
    assert sorted(((r.c_custkey, r.version_no, r.c_name, r.valid_from, r.valid_to) for r in found), key=repr) == _history(customers, changes)
    assert all(r.is_current == (r.valid_to is None) for r in found)
    assert sum(r.c_custkey == 7 for r in found) > 1000


def test_an_older_file_that_came_late_is_found(spark):
    def change(key, name, hour, produced, action="INSERT"):
        file = f"customer/x/customer_202606{produced}T000000_1.csv" if produced else "customer/by_hand.csv"
        return (*_row(key, name), START + dt.timedelta(hours=hour), file, action)

    changes = [
        change(1, "new", 1, "05"), change(1, "old", 2, "03"),                        # overwritten by an older change
        change(2, "old", 1, "03"), change(2, "new", 2, "05"),                        # in order
        change(3, "new", 1, "05"), change(3, None, 2, "03", "DELETE"),               # deleted by an older change
        change(4, "new", 1, "05"), change(4, "hand", 2, None),                       # the winner has no production time
        change(5, "hand", 1, None), change(5, "new", 2, "05"), change(None, "x", 1, "05"), change(None, "x", 2, "03"),
        change(6, "a", 1, "04"), change(6, "b", 2, "06"), change(6, "c", 3, "05"),   # the newest was in between
        change(7, "new", 1, "05"), change(7, "old", 1, "03"),                        # the same load
    ]
    changes += [change(8, str(i), i / 60, "09" if i == 5 else "02") for i in range(3000)]
    df = spark.createDataFrame(changes * 2, CHANGES).repartition(4)
    found = {r.entity_key: (r.winner_action, r.winner_produced_at.day, r.newest_produced_at.day) for r in late_change_overwrites("customer", df).collect()}
    assert found == {1: ("INSERT", 3, 5), 3: ("DELETE", 3, 5), 6: ("INSERT", 5, 6), 8: ("INSERT", 2, 9)}
