import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendlens.llm import fill_in_middle as fim
from tests.llm.brute import documents


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id, text):
    """The rearranged text, by plain string work."""
    text = text or ""
    h = [int(sha(f"7:{doc_id}")[8 * i:8 * i + 8], 16) for i in range(4)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return n, "plain", None, None, text
    i, j = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(lines[:i]), "".join(lines[i:j]), "".join(lines[j:])
    if h[3] % 100 < 50:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_whole_table_is_rearranged_and_restored(spark, sf_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    for r in fim.rearranged_documents(spark, sf_dir).collect():
        n, form, prefix, middle, output = expected(r.doc_id, texts.pop(r.doc_id))
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output_sha256) == (
            n, form, prefix, middle, sha(output))
        assert form == "plain" or r.restored_sha256 != r.output_sha256
    assert not texts


ODD = [None, "", "\n", "\n\n", "a", "a\n", "é\nß𝄞\r\n漢字", "a <P> b\nc", "<\n<S\n>\nP>\nM", "\x00\n\x7f\n",
       "line\n" * 100_000, "x" * 1_000_000, " \n \n"]


@pytest.mark.parametrize("unit", ["line", "character"])
def test_odd_texts_come_back(spark, unit):
    rows = fim.rearrange(documents(spark, ODD), unit=unit)
    got = rows.withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect()
    assert {r.doc_id: r.back for r in got} == {i: t or "" for i, t in enumerate(ODD)}
    if unit == "line":
        assert {r.doc_id: (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output)
                for r in got} == {i: expected(i, t) for i, t in enumerate(ODD)}


def test_repeated_ids_shares_and_empty_table(spark):
    rows = documents(spark, ["a\nb\nc\nd"] * 400)
    assert fim.rearrange(rows.limit(0)).collect() == []
    forms = [r.form for r in fim.rearrange(rows, percent=50, suffix_first_percent=0).collect()]
    assert set(forms) == {"plain", "psm"} and 150 < forms.count("plain") < 250
    twice = fim.rearrange(rows.limit(1).union(rows.limit(1))).collect()
    assert len(twice) == 2 and twice[0] == twice[1]
    with pytest.raises(ValueError):
        fim.rearrange(rows, markers=("aa", "<S>", "<M>"))


@given(st.text(alphabet="ab\n\né漢𝄞\x00\x8a\x0b", max_size=60))
def test_unit_ends_match_a_walk_through_the_text(text):
    raw = text.encode()
    for unit, parts in (("line", re.findall(r"[^\n]*\n|[^\n]+", text)), ("character", list(text))):
        units = fim.Units(raw, unit)
        assert units.count == len(parts)
        assert [units.end(k) for k in range(len(parts) + 1)] == [
            len("".join(parts[:k]).encode()) for k in range(len(parts) + 1)]
    assert fim.count_characters(raw) == len(text)
