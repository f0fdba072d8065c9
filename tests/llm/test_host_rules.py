import re
from collections import Counter

from orderhouse.llm.host_rules import judge_documents

from .conftest import as_docs

PLAIN = " ".join(f"word{i}" for i in range(40))


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if count[w] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_measures_match_a_plain_count(spark, odd_docs):
    repeats = ["a b c d e f g h i " * 5, "a b c d e f g h\n" * 2 + PLAIN, "x " * 30, PLAIN + " " + PLAIN, "# $ |<>\r\n \n\n" + PLAIN, "a b c d e f g"]
    for docs in (odd_docs.dropDuplicates(["doc_id"]), as_docs(spark, repeats)):
        text = {r.doc_id: r.text for r in docs.collect()}
        rows = judge_documents(docs).collect()
        assert len(rows) == len(text)
        for r in rows:
            assert tuple(r)[1:7] == by_hand(text[r.doc_id]), r


def test_a_failing_host_takes_its_other_documents_along(spark):
    docs = as_docs(spark, ["too short"] * 50 + [PLAIN], "bad")
    for n in range(6):
        docs = docs.union(as_docs(spark, [PLAIN] * 30 + ["too short"], f"good{n}", 100 * (n + 1)))
    docs = docs.union(as_docs(spark, ["too short", PLAIN], "new", 1000)).union(as_docs(spark, [PLAIN], None, 2000))
    kept = {r.doc_id: r.kept for r in judge_documents(docs).collect()}
    assert not any(kept[i] for i in range(51))
    assert all(kept[100 * (n + 1) + i] == (i < 30) for n in range(6) for i in range(31))
    assert kept[1001] and kept[2000]


def test_symbols_repeated_lines_and_word_length_count(spark):
    lines = "\n".join(["one line of words"] * 4 + [PLAIN])
    bad = [PLAIN + " #" * 5, lines, " ".join("abcdefghijklm"[i % 13] + str(i % 10) for i in range(40)), " ".join(f"averylongword{i}" for i in range(40))]
    docs = as_docs(spark, bad + [PLAIN] * 40, "mixed").union(as_docs(spark, [PLAIN + " #" * 5] * 30 + [PLAIN], "noisy", 100))
    for n in range(6):
        docs = docs.union(as_docs(spark, [PLAIN] * 30, f"good{n}", 200 + 100 * n))
    rows = {r.doc_id: r for r in judge_documents(docs).collect()}
    assert not any(r.base_failed for r in rows.values())
    assert {i for i, r in rows.items() if not r.kept} == {*range(4), *range(100, 131)}


def test_no_documents(no_docs):
    assert judge_documents(no_docs).count() == 0
