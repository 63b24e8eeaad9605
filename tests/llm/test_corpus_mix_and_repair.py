"""Mixing, filter audits and conversation repair against brute force, on small tables
made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations, product

import pytest

from fleetcast.llm import filter_audit
from fleetcast.llm.conversation_repair import DELETE, INSERT, REROLE, TRUNCATED, cheapest_repair, repair_report, repaired_turns
from fleetcast.llm.filter_audit import audit_filters
from fleetcast.llm.mixing import mix, repeated, weights_in_turn

TURNS = "conv_id bigint, turn bigint, role string, text string"


def sized(spark, rows):
    """Documents with extra columns whose names the mix makes or uses itself."""
    return spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id bigint, source string, size bigint, copies string, rank string")


def shared_out(sizes, weights, share, most):
    """Targets by handing out what stopped sources leave, again and again."""
    left, targets, open_sources = share * sum(sizes.values()), dict.fromkeys(sizes, 0.0), set(sizes)
    while left > 1e-9 and open_sources:
        total, given = sum(weights[s] for s in open_sources), left
        for s in list(open_sources):
            more = min(given * weights[s] / total, most * sizes[s] - targets[s])
            targets[s] += more
            left -= more
            if targets[s] >= most * sizes[s] - 1e-9:
                open_sources.discard(s)
    return targets


def test_a_mix_meets_its_targets(spark):
    draw = random.Random(1)
    rows = [(i, draw.choice(["a", "b", "b", "b", "é", "z", None]), min(int(draw.paretovariate(0.9) * 20), 3000)) for i in range(3000)]
    rows += [(5000, "empty", None), (5001, "empty", 0), (None, "a", 50), (None, "a", 50)]
    docs = sized(spark, rows)
    weights = weights_in_turn(docs, (3, 1, 2))
    order = sorted({r[1] for r in rows if r[1]}) + [None]
    assert {r.source: r.weight for r in weights.collect()} == {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    mixed = mix(docs, weights)
    found = mixed.collect()
    assert len(found) == len(rows) and mixed.columns == ["doc_id", "source", "size", "rank", "source_size", "target", "copies"]
    assert all(0 <= r.copies <= 2 for r in found)
    sizes, taken, longest = Counter(), Counter(), Counter()
    for r in found:
        sizes[r.source] += r.size or 0
        taken[r.source] += r.copies * (r.size or 0)
        longest[r.source] = max(longest[r.source], r.size or 0)
    targets = shared_out(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5, 2)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= max(0.01 * targets[s], 0.1 * longest[s])
    again = mix(docs.repartition(7), weights)
    assert sorted(map(str, again.collect())) == sorted(map(str, found))
    assert repeated(mixed).count() == sum(r.copies for r in found)


def test_mixing_an_empty_table_or_too_much(spark):
    docs = sized(spark, [])
    assert mix(docs, weights_in_turn(docs, (1,))).count() == 0
    with pytest.raises(ValueError):
        mix(docs, weights_in_turn(docs, (1,)), share=3)


def failed(text):
    """The default conditions, word by word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
    }


@pytest.mark.parametrize("most_blocks", [8192, 0])
def test_filter_audit_equals_applying_every_order(spark, monkeypatch, most_blocks):
    monkeypatch.setattr(filter_audit, "BROADCAST_BLOCKS", most_blocks)
    draw = random.Random(2)
    long = [" ".join(draw.choices([f"w{i}" for i in range(n)], k=250)) for n in (40, 900, 900)]
    texts = [None, "", " \n", "SHOUT", "a # b", *long, long[1].upper(), long[2] + " $", "x" * 100_000]
    rows = [(i, draw.choice(texts), draw.choice(["en", "de", None]), "c") for i in range(120)]
    rows += [(200, long[1], "en", "c"), (200, long[1], "en", "c"), (None, long[1], "en", "c"), (0, "new text", "fr", "c")]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 120, 2)] + [(2, 1, 1), (999, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, fails string")
    labelled = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    ids = defaultdict(set)
    for i, text, *_ in rows:
        ids[text or ""].add(i)
    want = defaultdict(Counter)
    for i, text, lang, _ in rows:
        fails = failed(text or "") | {"E": i is not None and any(j < i for j in ids[text or ""] if j is not None)}
        for order in permutations("ABCDE"):
            gone = False
            for step, f in enumerate(order, 1):
                row = want[lang or "", "".join(order), step]
                now = fails[f] and not gone
                row["redundant"] += fails[f] and gone
                row["unique_fails"] += fails[f] and sum(fails.values()) == 1
                row["removed"] += now
                row["good_lost"] += now and i in good
                row["toxic_lost"] += now and i in toxic
                gone = gone or now
                row["kept"] += not gone
    shapley = Counter()
    for (lang, order, step), row in want.items():
        shapley[lang, order[step - 1]] += row["removed"]
    found = audit_filters(docs, labelled).collect()
    assert len(found) == len(want) == 4 * 600
    for r in found:
        row = want[r.part, r.filter_order, r.step]
        assert all(r[c] == row[c] for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"))
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_auditing_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).count() == 0


def every_repair(symbols, inserts=3):
    """The least cost and audit over all sequences of edits with few inserts."""
    best = (99, "")

    def go(rest, roles, cost, audit, left):
        nonlocal best
        if cost > best[0]:
            return
        if not rest and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, audit))
        if left:
            for role in "ua":
                go(rest, roles + role, cost + INSERT, audit + "I", left - 1)
        if rest:
            go(rest[1:], roles, cost + DELETE, audit + "D", left)
            if rest[0] != "-":
                extra = TRUNCATED * rest[0].isupper()
                go(rest[1:], roles + rest[0].lower(), cost + extra, audit + "K", left)
                for role in "ua":
                    go(rest[1:], roles + role, cost + REROLE + extra, audit + "R", left)

    go(symbols, "", 0, "", inserts)
    return best


def test_repairs_are_the_cheapest():
    for n in range(4):
        for symbols in map("".join, product("suaUA-x", repeat=n)):
            assert cheapest_repair(symbols) == every_repair(symbols)
    draw = random.Random(3)
    for _ in range(40):
        symbols = "".join(draw.choices("suaUSAx-", k=5))
        assert cheapest_repair(symbols) == every_repair(symbols)


def test_long_conversations_are_repaired_quickly():
    draw = random.Random(4)
    symbols = "".join(draw.choices("uaUA-", weights=(8, 8, 1, 1, 1), k=50_000))
    cost, audit = cheapest_repair(symbols)
    assert len(audit) - audit.count("I") == len(symbols) and cost > 0


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "user", "Are you there"), (1, 2, "user", "Are you there"), (1, 5, "assistant", "Yes."),
        (2, None, None, None), (3, None, "user", "Why?"), (3, 4, "assistant", "So."), (None, 0, "user", "Lost."), (4, 0, "user", "long " * 200_000 + "."),
    ]
    turns = spark.createDataFrame(rows, TURNS)
    listed = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5, None)], "conv_id bigint")
    found = {r.conv_id: r for r in repair_report(turns, listed).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5]
    row = found[1]
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (2, 0, 1, 1, 2)
    assert (row.cost, row.audit) == (6, "KKDDK")
    assert row.repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Hi!\nassistant:Yes.").hexdigest()
    assert (found[2].blank, found[2].audit, found[2].gaps) == (1, "D", 0)
    assert (found[3].gaps, found[3].cost, found[3].audit) == (0, 0, "KK")
    assert found[4].audit == "KI"
    assert (found[5].cost, found[5].audit, found[5].repaired_sha256) == (0, "", hashlib.sha256().hexdigest())
    told = [(r.turn, r.role, r.text) for r in repaired_turns(turns.where("conv_id < 4")).orderBy("conv_id", "turn").collect()]
    assert told == [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Yes."), (0, "user", "Why?"), (1, "assistant", "So.")]
    assert repair_report(turns.limit(0)).count() == 0
