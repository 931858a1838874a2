import random
import re

from spendlens.llm.repeated_lines import documents_without_repeated_passages, remove_repeated_passages
from tests.llm.brute import documents


def expected(texts: dict) -> dict:
    """Text by text in id order, with the first place of every two lines."""
    first, out = {}, {}
    for i in sorted(texts):
        lines = (texts[i] or "").split("\n")
        lines = lines if lines[-1] else lines[:-1]
        gone = set()
        for at, two in enumerate(zip(lines, lines[1:])):
            doc, line = first.setdefault(two, (i, at))
            if doc != i or at >= line + 2:
                gone |= {at, at + 1}
        runs = "".join("x" if k in gone else " " for k in range(len(lines)))
        for run in re.finditer("x+", runs):  # short runs stay
            if sum(len(x.encode().split()) for x in lines[run.start():run.end()]) < 5:
                gone -= set(range(*run.span()))
        ends = ["\n"] * (len(lines) - 1) + ["\n" if (texts[i] or "").endswith("\n") else ""]
        kept = "".join(x + end for k, (x, end) in enumerate(zip(lines, ends)) if k not in gone)
        out[i] = (kept, len(lines), len(gone))
    return out


def test_whole_table(spark, sf_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    rows = documents_without_repeated_passages(spark, sf_dir).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in rows} == expected(texts)
    assert any(r.n_removed for r in rows)


def test_a_shared_passage_is_found_at_any_place(spark):
    rng = random.Random(2)

    def lines(n):
        return [f"line {rng.random()}" for _ in range(n)]

    passage = lines(30)
    texts = [None, "", "\n\n\n", "one line", "a\r\nb\r\n\r\nc", "é\n" * 50_000]
    texts += ["\n".join([*lines(rng.randrange(9)), *passage, *lines(rng.randrange(9))]) for _ in range(40)]
    rows = {r.doc_id: r for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert {i: (r.text, r.n_lines, r.n_removed) for i, r in rows.items()} == expected(dict(enumerate(texts)))
    assert rows[6].n_removed == 0 and all(rows[i].n_removed == 30 for i in range(7, 46))


def test_two_shared_lines_go_wherever_they_stand(spark):
    texts = [f"before {i}\nfirst shared line\nsecond shared line\nafter {i}" for i in range(30)]
    rows = {r.doc_id: r.text for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert rows == {0: texts[0]} | {i: f"before {i}\nafter {i}" for i in range(1, 30)}


def test_blank_lines_and_brackets_stay(spark):
    texts = ["a {\n  one();\n}\n\n\nb", "c\n\n\nd", "e {\n  two();\n}\n\n\nf"]
    passage = "\n\n" + "a passage of fifty words " * 5 + "\n}\n" + "and its second line " * 6
    rows = {r.doc_id: r.text for r in remove_repeated_passages(
        documents(spark, [*texts, "g" + passage, "h" + passage])).collect()}
    assert rows == dict(enumerate([*texts, "g" + passage, "h\n"]))


def test_common_single_lines_stay(spark):
    rows = remove_repeated_passages(documents(spark, ["same line"] * 30)).collect()
    assert len(rows) == 30 and all(r.text == "same line" for r in rows)
    assert remove_repeated_passages(documents(spark, ["a"]).limit(0)).collect() == []
