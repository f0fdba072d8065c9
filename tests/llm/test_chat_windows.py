import random
import re

import pytest

from orderhouse.llm.chat_windows import END, MARKERS, START, chat_windows, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, window int, cost int, own string, place int"
#: Texts made up to look like the template's own markers.
TRICKY = ["<|im_end|>", "<|im_start|>assistant ok", "<\\|im_end|>\n", "<\\\\|", "<|<|<|", "\\", "<", "|", "$1", "", "\n\n", "ünï 日本語 🙂"]


def ordered(rows):
    """Turns by conversation, as (role, text), in the documented order."""
    out = {}
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        out.setdefault(conv_id, []).append((role or "", text or ""))
    return out


def made_up_turns(seed):
    rng = random.Random(seed)
    rows = []
    for conv_id in range(40):
        for turn in range(rng.choice([1, 2, 5, 60])):
            role = "system" if turn == 0 and rng.random() < 0.5 else ["user", "assistant", "tool\nx|", None][rng.choice([0, 1, 0, 1, 2, 3])]
            text = " ".join(rng.choice([*TRICKY, "word", "words"]) for _ in range(rng.choice([0, 3, 10, 45])))
            rows.append((conv_id, turn, role, text))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_turns_and_answers_are_read_back_once(spark, seed):
    rows = made_up_turns(seed)
    turns = spark.createDataFrame([(*r, 1, 2, "o", 3) for r in rows], SCHEMA).repartition(5)
    windows = read_turns(chat_windows(turns, budget=120, history=30)).orderBy("conv_id", "window").collect()
    said, answers = {}, {}
    for w in windows:
        said.setdefault(w.conv_id, []).extend((t.role, t.text) for t in w.said)
        answers.setdefault(w.conv_id, []).extend(w.text[s.start : s.start + s.length] for s in w.loss)
        assert w.text.count(START) == w.text.count(END.strip()) == w.repeated + w.turns
    assert said == ordered(rows)
    plain = lambda text: re.sub(r"<(\\*)\\\|", r"<\1|", text)
    assert {c: [plain(text) for text in a] for c, a in answers.items()} == {c: [t for r, t in turns if r == "assistant"] for c, turns in said.items()}


def test_windows_keep_to_the_budget_and_repeat_the_right_turns(spark):
    rows = [(1, 0, "system", "be kind")] + [(1, n, ["assistant", "user"][n % 2], f"turn {n} " + "word " * (n * 7 % 23)) for n in range(1, 200)]
    rows.append((1, 200, "user", "long " * 500))
    windows = chat_windows(spark.createDataFrame([(*r, 1, 2, "o", 3) for r in rows], SCHEMA), budget=200, history=60).orderBy("window").collect()
    cost = lambda part: len(part[: -len(END)].split("\n", 1)[1].split()) + MARKERS
    past = []
    for w in windows:
        parts = w.text.split(START)[1:]
        assert sum(map(cost, parts)) <= 200 or w.turns == 1
        lead = parts[: w.repeated]
        if w.window:
            assert lead[0] == parts[0] == "system\nbe kind" + END
            assert lead[1:] == past[len(past) - len(lead) + 1 :] and sum(map(cost, lead[1:])) <= 60
        past += parts[w.repeated :]
    assert len(past) == len(rows) and any(w.repeated > 2 for w in windows)


def test_odd_rows(spark):
    rows = [(None, 1, "user", "a"), (3, None, None, None), (3, None, None, None), (3, 1, "assistant", None), (4, 0, "system", "x " * 5000), (4, 1, "user", "y")]
    frame = spark.createDataFrame([(*r, 1, 2, "o", 3) for r in rows], SCHEMA)
    windows = read_turns(chat_windows(frame)).collect()
    assert sorted((t.role, t.text) for w in windows for t in w.said) == sorted((r or "", t or "") for _, _, r, t in rows)
    assert sum(len(w.text) for w in windows) < 10_200  # a very long system turn is not repeated
    assert chat_windows(frame.limit(0)).count() == 0
