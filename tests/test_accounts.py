"""Linked accounts against a plain walk through the links."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from churnlens.operators.accounts import linked_account_groups
from churnlens.plans import change_feed
from churnlens.sources import read_table
from conftest import data_root

SPACE = " \t\n\r\f\v"


def expected_groups(lines):
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    sharing, marks = defaultdict(set), defaultdict(set)
    for customer, email in lines:
        if customer:
            marks[customer] |= {("number", customer.strip(SPACE).lstrip("0")), ("email", (email or "").strip(SPACE).lower())}
    for customer, own in marks.items():
        own -= {("number", ""), ("email", "")}
        for mark in own:
            sharing[mark].add(customer)
    out, seen = {}, set()
    for start in marks:
        group, todo = set(), [start] if start not in seen else []
        while todo:
            customer = todo.pop()
            if customer not in group:
                group.add(customer)
                todo += [x for mark in marks[customer] for x in sharing.pop(mark, ())]
        seen |= group
        out |= {digest(x): (min(map(digest, group)), len(group)) for x in group}
    return out


def groups(df):
    return {r.CustomerID: (r.group_id, r.group_size) for r in df.collect()}


def test_links_carry_on_through_others(spark):
    # Made-up IDs and addresses.
    lines = [("1", "a@x.example"), ("001 ", "b@x.example"), ("2", " B@X.example"), ("3", None), ("0", ""), ("00", " "), (None, "a@x.example"), ("", None)]
    lines += [("4", None), ("4", "hub@x.example")] + [(str(i), "HUB@x.example") for i in range(100, 160)]
    found = groups(linked_account_groups(spark.createDataFrame(lines, "CustomerID string, Email string")))
    assert found == expected_groups(lines)
    assert sorted(n for _, n in found.values()) == [1] * 3 + [3] * 3 + [61] * 61


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_tables(spark, folder):
    base = str(data_root() / folder)
    lines = [tuple(r) for t in ("customer_extract", "customer_updates") for r in read_table(spark, base, t).select("CustomerID", "Email").distinct().collect()]
    assert groups(change_feed.linked_account_groups(spark, base)) == expected_groups(lines)
