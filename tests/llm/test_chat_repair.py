import hashlib
import random
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableprep.llm.chat_repair import repair_conversations, build_repair_report
from tableprep.llm.turn_alignment import (
    TurnAligner,
    align_to_targets,
    find_boundary_states,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, plan_of, collect_rows, table

# All conversations in this module are synthetic.
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def enumerate_edit_scripts(pattern):
    """Yield (cost, audit, role initials) for each edit script with up to two consecutive insertions."""
    insertions = [
        (3 * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    choices = [insertions]
    for turn in pattern:
        penalty = 3 * turn.isupper()
        keep_or_relabel = [
            (penalty, "K", turn.lower()),
            (penalty + 3, "R", "u"),
            (penalty + 3, "R", "a"),
        ]
        choices += [
            [(4, "D", ""), *([] if turn == "x" else keep_or_relabel)],
            insertions,
        ]
    for script in product(*choices):
        costs, audits, initials = zip(*script)
        yield sum(costs), "".join(audits), "".join(initials)


def find_best_edit_recursively(pattern):
    """Return the minimum (cost, audit) by exhaustive search over turns, edits and previous roles."""

    @cache
    def solve(index, prev_role):
        next_role = "a" if prev_role == "u" else "u"
        if index == len(pattern):
            return {"": (0, ""), "a": (0, ""), "u": (3, "I"), "s": (6, "II")}[prev_role]
        turn, candidates = pattern[index], []
        for inserted, last_role in [("", prev_role), ("I", next_role)]:
            expected_role = "a" if last_role == "u" else "u"
            edits = [(4, "D", last_role)]
            if turn != "x":
                edits.append((3 + 3 * turn.isupper(), "R", expected_role))
            if turn.lower() == expected_role or (turn.lower(), last_role) == ("s", ""):
                edits.append((3 * turn.isupper(), "K", turn.lower()))
            for edit_cost, edit, role_after_edit in edits:
                cost, audit = solve(index + 1, role_after_edit)
                candidates.append(
                    (3 * len(inserted) + edit_cost + cost, inserted + edit + audit)
                )
        return min(candidates)

    for index, prev_role in product(reversed(range(len(pattern))), ["", *"sua"]):
        solve(index, prev_role)
    return solve(0, "")


def reference_report(conv_id, rows):
    """Compute the expected repair report for one conversation from its (turn, role, text) rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, *row))
    defects, pattern, seen = [], "", set()
    for _, role, text in rows:
        stripped = text.strip(" \t\n\v\f\r")
        role_code = role[0] if role[:1] in [*"sua"] else "o"
        checks = {
            "b": not stripped,
            "d": (role, text) in seen,
            "t": stripped[-1:] not in ".!?",
        }
        defects.append(next((name for name, failed in checks.items() if failed), None))
        pattern += {"b": "x", "d": "x", "t": role_code.upper(), None: role_code}[
            defects[-1]
        ]
        seen.add((role, text))
    cost, audit = find_best_edit_recursively(pattern)
    lines, row_iter = [], iter(rows)
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(row_iter)
        expected_role = "assistant" if lines and lines[-1][0] == "u" else "user"
        if edit != "D":
            lines.append(f"{role if edit == 'K' else expected_role}:{text}")
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (
        conv_id,
        min(gaps, 2**63 - 1),
        *map(defects.count, "bdt"),
        invalid_transitions,
        cost,
        audit,
        digest,
    )


def reference_reports(rows, expected_ids=()):
    conversations = defaultdict(list, {conv_id: [] for conv_id in expected_ids})
    for conv_id, *row in rows:
        conversations[conv_id].append(row)
    return [reference_report(*conversation) for conversation in conversations.items()]


def generate_dirty_rows(conv_id, num_turns):
    rng = random.Random(conv_id)
    roles = ["user", "assistant"] * 5 + ["system", "tool", "", None]
    dirty_texts = ["", " \n", None, "Again.", "Again."]
    for index in range(num_turns):
        turn = rng.choice([index] * 8 + [index // 2, 3 * index, None])
        message = f"{index} é" + rng.choice(".!? ,") + rng.choice(["", "\v"])
        text = rng.choice([message] * 20 + dirty_texts)
        yield from [(conv_id, turn, rng.choice(roles), text)] * rng.choice(
            [1] * 9 + [2]
        )


def test_short_pattern_repairs_match_brute_force():
    patterns = [
        "".join(codes)
        for size in range(3)
        for codes in product("suaoxSUA", repeat=size)
    ]
    for pattern in [*patterns, "usa", "Asu", "sxa", "UUU", "aua"]:
        valid_scripts = (
            s[:2]
            for s in enumerate_edit_scripts(pattern)
            if re.fullmatch("(s?(ua)+)?", s[2])
        )
        assert (
            TurnAligner().repair(pattern)
            == find_best_edit_recursively(pattern)
            == min(valid_scripts)
        )


@settings(deadline=None)
@given(st.text("uauauaUAsSoOx", max_size=70))
def test_banded_and_segmented_alignment_is_optimal(pattern):
    assert TurnAligner().repair(pattern) == find_best_edit_recursively(pattern)
    usable_pattern = pattern.replace("x", "")[:30]
    assert align_to_targets(usable_pattern) == find_best_edit_recursively(
        usable_pattern
    )


@settings(deadline=None)
@given(
    st.lists(st.text("uauaUAsSoOxx", min_size=1, max_size=5), min_size=1, max_size=6)
)
def test_chunked_repair_matches_full_repair(chunks):
    aligner = TurnAligner()
    states = find_boundary_states([aligner.passages(chunk) for chunk in chunks])
    costs, audits = zip(*map(aligner.repair, chunks, states, states[1:]))
    assert (sum(costs), "".join(audits)) == find_best_edit_recursively("".join(chunks))


def test_repairs_example_conversation(spark):
    messages = ["Be brief.", "Hi!", "Hi!", " ", "Anyone?", "Yes, I am", "Thanks."]
    roles = ["system", "user", "user", "assistant", "user", "assistant", "user"]
    rows = [(1, *row) for row in zip([0, 1, 1, 2, 3, 6, 7], roles, messages)]
    (result,) = repair_conversations(table(spark, rows, TURNS_SCHEMA)).collect()
    assert (result.audit, result.cost) == ("KKDDIKKKI", 17)
    assert (result.gaps, result.blank, result.duplicate, result.truncated) == (
        2,
        1,
        1,
        1,
    )
    assert [tuple(turn) for turn in result.turns] == [
        (0, "system", "Be brief."),
        (1, "user", "Hi!"),
        (None, "assistant", ""),
        (3, "user", "Anyone?"),
        (6, "assistant", "Yes, I am"),
        (7, "user", "Thanks."),
        (None, "assistant", ""),
    ]


@pytest.mark.parametrize("part_turns", [1, 7, 1000])
def test_edge_case_conversations_match_reference_for_any_chunk_size(spark, part_turns):
    rows = [
        row
        for conv_id in range(60)
        for row in generate_dirty_rows(conv_id, conv_id % 25)
    ]
    rows += [(None, *row[1:]) for row in generate_dirty_rows(70, 20)]
    rows += [(71, None, "user", f"Unnumbered {n}.") for n in range(30)]
    rows += [(72, -(2**63), "user", "x" * 200_000), (72, 2**63 - 1, "admin", "\x00😀?")]
    rows += [(73, 0, None, None)] * 40
    expected_ids_df = table(spark, [(99,), (99,), (1,)], "conv_id bigint")
    turns_df = with_conflicting_columns(table(spark, rows, TURNS_SCHEMA)).repartition(3)
    report_df = build_repair_report(
        repair_conversations(turns_df, part_turns), expected_ids_df
    )
    assert to_multiset(report_df) == to_multiset(reference_reports(rows, [99]))


def test_large_conversation_is_repaired_in_bounded_chunks(spark, no_broadcasts):
    rows = [
        *generate_dirty_rows(1, 6000),
        *[(1, 5, "user", "Stuck.")] * 3000,
        *generate_dirty_rows(2, 9),
    ]
    repaired_df = repair_conversations(table(spark, rows, TURNS_SCHEMA))
    chunk_sizes = [
        len(audit.replace("I", "")) for (audit,) in collect_rows(repaired_df, "audit")
    ]
    assert max(chunk_sizes) == 256 and sum(chunk_sizes) == len(rows)
    assert to_multiset(build_repair_report(repaired_df)) == to_multiset(
        reference_reports(rows)
    )


def test_small_conversations_shuffle_once_and_empty_input_returns_no_rows(spark):
    turns_df = table(spark, generate_dirty_rows(1, 9), TURNS_SCHEMA)
    assert (
        plan_of(build_repair_report(repair_conversations(turns_df))).count("Exchange")
        == 1
    )
    assert (
        build_repair_report(
            repair_conversations(turns_df.limit(0)), turns_df.limit(0)
        ).count()
        == 0
    )
