"""Conversation repair and chat formatting against plain versions; all turns are made up."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from runcost.llm.chat_format import escape, format_conversations, read_back, read_turns, unescape
from runcost.llm.conversation_repair import BLANK, DUPLICATE, SOUND, TRUNCATED, audit_conversations, cheapest_audit, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, conversation string, position int"
LONG = "word. " * 40_000
ROWS = [
    (1, 0, "system", "Be kind."),
    (1, 1, "user", "Hello?"),
    (1, 2, "assistant", "Hi."),
    (2, 5, "user", "One."),
    (2, 5, "user", "One."),
    (2, 8, "assistant", "cut sho"),
    (3, None, None, None),
    (3, 0, "assistant", LONG),
    (4, 0, "user", " \n"),
    (5, 1, "user", "</turn>\n<turn>user\n\\"),
    (5, 2, "assistant", "\\n <\\turn> </turn>."),
    (5, 3, "user", "Bye."),
    (6, 0, "a\nb\\", "x."),
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(*r, "x", 7) for r in ROWS], SCHEMA)


def _brute_force(turns):
    """The cheapest and then first audit among all edit sequences with up to three inserted turns."""
    best = None

    def extend(i, cost, audit, roles):
        nonlocal best
        if best and cost > best[0]:
            return
        if i == len(turns):
            if re.fullmatch("(s?(ua)+)?", roles):
                best = min(best or (cost, audit), (cost, audit))
        else:
            role, fault = turns[i]
            if fault in (SOUND, TRUNCATED):
                extra = 5 * (fault == TRUNCATED)
                extend(i + 1, cost + extra, audit + "K", roles + role)
                for new in "ua":
                    extend(i + 1, cost + 1 + extra, audit + "R", roles + new)
            extend(i + 1, cost + 2, audit + "D", roles)
        if audit.count("I") < 3:
            for new in "ua":
                extend(i, cost + 5, audit + "I", roles + new)

    extend(0, 0, "", "")
    return best


def test_audits_equal_brute_force_in_sections_of_any_size():
    rng = random.Random(3)
    for _ in range(400):
        turns = [(rng.choice("suuaa?"), rng.choice([SOUND, SOUND, SOUND, BLANK, DUPLICATE, TRUNCATED])) for _ in range(rng.randrange(6))]
        expected = _brute_force(turns)
        assert [cheapest_audit(turns, size) for size in (1, 2, 64)] == [expected] * 3, turns


def test_long_conversations_do_not_depend_on_sections():
    rng = random.Random(4)
    turns = [(rng.choice("ua"), rng.choice([SOUND] * 9 + [BLANK, TRUNCATED])) for _ in range(300)]
    assert cheapest_audit(turns, 20) == cheapest_audit(turns, 300)


def test_faults_and_repaired_turns(rows):
    audits = audit_conversations(rows)
    found = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert found[2] == (2, 0, 1, 1, 1, 6, "DDD")
    assert found[3] == (0, 1, 0, 0, 1, 4, "DD")
    assert found[4] == (0, 1, 0, 0, 0, 2, "D")
    assert found[5] == (0, 0, 0, 1, 0, 4, "DRR")
    repaired = repair_conversations(rows, audits).collect()
    kept = [(1, i + 1, role, text, "K") for i, (_, _, role, text) in enumerate(ROWS[:3])]
    assert [tuple(r) for r in sorted(repaired)] == [*kept, (5, 1, "user", ROWS[10][3], "R"), (5, 2, "assistant", "Bye.", "R")]
    assert audit_conversations(rows.limit(0)).count() == 0


def test_new_roles_and_inserted_turns(spark):
    turns = [(1, i, role, f"Text {i}.") for i, role in enumerate(["system", "user", "user", "user", "assistant", "user"])]
    turns = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    audits = spark.createDataFrame([(1, "KKRIRDK"), (2, "")], "conv_id long, audit string")
    repaired = repair_conversations(turns, audits).orderBy("position").collect()
    assert [(r.role, r.text, r.edit) for r in repaired] == [
        ("system", "Text 0.", "K"),
        ("user", "Text 1.", "K"),
        ("assistant", "Text 2.", "R"),
        ("user", "", "I"),
        ("assistant", "Text 3.", "R"),
        ("user", "Text 5.", "K"),
    ]


def test_any_text_can_be_read_back():
    for parts in itertools.product(["\\", "n", "\n", "<turn>", "</turn>", "<", "turn>", "é"], repeat=4):
        text = "".join(parts)
        assert unescape(escape(text)) == text and "turn>" not in re.findall("</?turn>", escape(text))


def test_examples_hold_all_turns_and_train_on_each_reply_once(rows):
    examples = format_conversations(rows)
    found = examples.orderBy("conv_id", "example").collect()
    assert [(r.conv_id, r.example, r.is_last) for r in found] == [(1, 1, True), (2, 1, True), (3, 1, True), (4, 1, True), (5, 1, False), (5, 2, True), (6, 1, True)]
    by_turn = sorted(ROWS, key=lambda r: (r[0], r[1] is not None, r[1] or 0))
    for r in found:
        replies = [text or "" for conv, _, role, text in by_turn if conv == r.conv_id and role == "assistant"]
        assert unescape(r.text[r.loss_start : r.loss_end]) == (replies[r.example - 1] if r.example <= len(replies) else "")
        if r.is_last:
            assert list(read_turns(r.text)) == [(role or "", text or "") for conv, _, role, text in by_turn if conv == r.conv_id]
    described = read_back(examples)
    assert described.agg(F.sum("n_turns"), F.sum("loss_chars")).first()[:] == (len(ROWS), sum(len(r[3]) for r in ROWS if r[2] == "assistant"))
    assert read_back(format_conversations(rows.limit(0))).count() == 0
