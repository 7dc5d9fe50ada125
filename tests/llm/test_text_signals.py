"""Quality rules: signals against a plain count, and the joint verdict on planted junk."""

import random

from cairn.llm import quality_rules

from .conftest import table


def plain_signals(text):
    words, word = [], ""
    for c in text or "":
        if c in " \t\n\v\f\r":
            words += [word] if word else []
            word = ""
        else:
            word += c
    words += [word] if word else []
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines, repeated = [], 0
    for line in (text or "").split("\n"):
        if line.strip(" \t\n\v\f\r"):
            repeated += line in lines
            lines.append(line)
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, repeated, len(inside)


def test_signals_match_a_plain_count():
    rng = random.Random(1)
    texts = ["".join(rng.choices(["a", "b", "c ", " ", "\n", " ", "é", "#", "\x1c"], k=n)) for n in range(200)]
    for text in [None, "", " ", "a b c", "a b c a b c", *texts]:
        assert quality_rules.text_signals(text)[:5] == plain_signals(text), repr(text)


def test_joint_verdict_rejects_several_kinds_of_junk(spark, odd_rows):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(500)]
    prose = [". ".join(" ".join(rng.choices(vocabulary, k=12)) for _ in range(12)) + "." for _ in range(300)]
    symbols = [t.replace(" ", "*** ") for t in prose[:20]]
    shouted = [(" ".join(t.split()[:30]).upper().replace(" ", "!! ") + "\n") * 3 for t in prose[20:40]]
    rows = [*enumerate(prose, 1000), *enumerate(symbols, 2000), *enumerate(shouted, 3000), *odd_rows]
    found = quality_rules.judge_quality(table(spark, rows)).collect()
    kept = {r.doc_id: r.kept for r in found}
    assert len(found) == len(rows)
    assert all(kept[i] for i in range(1000, 1300))
    assert not any(kept[i] for i in [*range(2000, 2020), *range(3000, 3020), 1, 2, 3, 7])
    assert all(0 <= r.quality <= 1 for r in found)


def test_empty_table(spark):
    assert quality_rules.judge_quality(table(spark, [])).count() == 0
