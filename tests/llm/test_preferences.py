"""Preference examples; all conversations here are made up for the tests."""

from __future__ import annotations

from collections import defaultdict

from strata.llm.preferences import preference_examples

TURNS = "pair_id long, side string, turn long, role string, text string, part string"


def rows_of(pair, chosen, rejected):
    return [(pair, side, i, *turn, "x") for side, turns in (("chosen", chosen), ("rejected", rejected))
            for i, turn in enumerate(turns)]


def examples(spark, rows):
    found = defaultdict(lambda: defaultdict(list))
    for r in preference_examples(spark.createDataFrame(rows, TURNS)).collect():
        trained = None if r.loss_start is None else r.rendered[r.loss_start:r.loss_end]
        found[r.pair_id][r.part].append((-1 if r.turn is None else r.turn, r.rendered, trained))
    return {pair: {part: sorted(turns, key=str) for part, turns in parts.items()} for pair, parts in found.items()}


def turn(i, role, text, trained=False):
    return i, f"<|im_start|>{role}\n{text}<|im_end|>\n", f"{text}<|im_end|>" if trained else None


def test_common_turns_become_the_prompt(spark):
    start = [("system", "be kind"), ("user", "hi"), ("assistant", "hello"), ("user", "more?")]
    got = examples(spark, rows_of(1, start + [("assistant", "yes"), ("user", "ok")], start + [("assistant", "no")]))
    assert got == {1: {"prompt": [turn(i, *t) for i, t in enumerate(start)],
                       "chosen": [turn(4, "assistant", "yes", True), turn(5, "user", "ok")],
                       "rejected": [turn(4, "assistant", "no", True)]}}


def test_odd_pairs(spark):
    rows = rows_of(1, [("user", "a")], [("user", "a")])  # equal sides
    rows += rows_of(2, [("user", "a")], [("user", "a"), ("assistant", "b")])  # one goes on
    rows += rows_of(3, [("user", "a")], [])  # one side only
    rows += rows_of(None, [("user", None), ("assistant", "<|im_end|>")], [("user", None), (None, "é")])
    rows += [(4, "chosen", None, "user", "first", "x"), (4, "rejected", None, "user", "first", "x"), (4, "chosen", 0, "assistant", "z", "x")]
    rows += [(5, "other", 0, "user", "ignored", "x")]
    assert examples(spark, rows) == {
        1: {"prompt": [turn(0, "user", "a")]},
        2: {"prompt": [turn(0, "user", "a")], "rejected": [turn(1, "assistant", "b", True)]},
        3: {"chosen": [turn(0, "user", "a")]},
        4: {"prompt": [turn(-1, "user", "first")], "chosen": [turn(0, "assistant", "z", True)]},
        None: {"prompt": [turn(0, "user", "")], "chosen": [turn(1, "assistant", "< |im_end|>", True)],
               "rejected": [turn(1, "", "é")]}}


def test_repeated_turn_numbers_and_no_rows(spark):
    rows = [(1, side, 0, "user", text, "x") for side in ("chosen", "rejected") for text in ("b", "a")]
    assert examples(spark, rows) == {1: {"prompt": [turn(0, "user", "a"), turn(0, "user", "b")]}}
    assert examples(spark, []) == {}


def test_conversations_are_rendered_whole(spark, corpus_dir):
    turns = spark.read.parquet(f"{corpus_dir}/conversations.parquet").collect()
    rows = [(t.conv_id, side, t.turn, t.role, t.text + "!" * (side == "rejected" and t.turn > 0), "x")
            for t in turns for side in ("chosen", "rejected")]
    got = examples(spark, rows)
    for pair in {t.conv_id for t in turns}:
        own = sorted((t.turn, t.role, t.text) for t in turns if t.conv_id == pair)
        assert got[pair]["prompt"] == [turn(*own[0])]
        assert [r[:2] for r in sorted(got[pair].get("chosen", []))] == [turn(*t)[:2] for t in own[1:]]
