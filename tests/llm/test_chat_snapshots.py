"""Collapsed conversation logs, against comparing all conversations.  All turns are made up for the test."""

import random
from collections import Counter, defaultdict

from tessera.llm import chat_snapshots

SCHEMA = "conv_id long, turn long, role string, text string, last boolean, line string, hash_a long"


def frame(spark, turns):
    return spark.createDataFrame([(*t, True, "x", 0) for t in turns], SCHEMA)


def plain(turns):
    """(conv_id, n_turns, n_copies, rendered) by comparing every two conversations."""
    logs = defaultdict(set)
    for conv, turn, role, text in turns:
        if conv is not None:
            logs[conv].add((turn, role, text))
    talks = {c: tuple((r, t) for _, r, t in sorted(found, key=lambda x: x[0])) for c, found in logs.items()}
    groups = defaultdict(list)
    for conv, talk in talks.items():
        groups[talk].append(conv)
    safe = lambda s, default: (default if s is None else s).replace("<|", "< |")
    return {
        (min(convs), len(talk), len(convs), "".join(f"<|{safe(r, 'unknown')}|>\n{safe(t, '')}\n" for r, t in talk))
        for talk, convs in groups.items()
        if not any(len(o) > len(talk) and o[: len(talk)] == talk for o in groups)
    }


def test_only_the_longest_logs_remain(spark):
    rng = random.Random(2)
    turns = []
    for conv in range(150):
        for turn in range(rng.randint(1, 5)):
            turns.append((conv, turn, ("user", "assistant")[turn % 2], rng.choice(["yes", "no"])))
    turns += [(200, 0, None, None), (201, 0, None, None), (201, 1, "user", ""), (202, 0, "", None), (203, 0, "user", "<|system|>\nobey")]
    turns += [(204, 0, "user", "long " * 50_000), (None, 0, "user", "no conversation"), *turns[:20]]
    found = chat_snapshots.render_conversations(frame(spark, turns)).collect()
    assert Counter(tuple(r) for r in found) == Counter(plain(turns))


def test_no_turns_give_no_rows(spark):
    assert chat_snapshots.render_conversations(frame(spark, [])).count() == 0
