"""Repeated passages, dataset manifests and fill-in-middle texts against plain Python."""

import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from flipwatch.llm import fill_in_middle, jobs, manifest, repeated_passages

# Columns after the text have names that the operators use themselves.
DOCS = "doc_id long, source string, lang string, n_chars long, text string, keep string, root string, n long"
RNG = np.random.default_rng(11)


def prose(n, kinds=400):
    return [f"W{k}é" for k in RNG.integers(0, kinds, n)]


def odd_texts():
    """Made-up texts: null, empty, white space, very long, marks, one word over and over."""
    return [None, "", " \n\t ", "word", " ".join(prose(40_000, 5000)), "has <S> a mark", "same " * 300, "same " * 120 + "end", "A b \x0b c"]


def frame(spark, texts, first_id=0):
    langs = [None, "en", "en", "en", "de", "é", ""]
    rows = [(first_id + i, None if i % 5 == 0 else f"s{i % 3}", langs[i % len(langs)], len(t or ""), t, "x", "y", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture
def table(spark, tmp_path):
    def write(docs):
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        return str(tmp_path)

    return write


def hexed(text):
    return sha256(text.encode()).hexdigest()


def removed_words(texts, window):
    """Ids to kept words, comparing every window with all earlier ones."""
    seen, kept = set(), {}
    for i, text in sorted(texts.items()):
        words = (text or "").encode().split()
        own = [tuple(words[k:k + window]) for k in range(len(words) - window + 1)]
        gone = {j for k, w in enumerate(own) if w in seen for j in range(k, k + window)}
        seen.update(own)
        kept[i] = [w.decode() for j, w in enumerate(words) if j not in gone], len(words)
    return kept


@pytest.mark.parametrize("window", [7, 50])
def test_repeated_passages_match_a_search_of_all_windows(spark, window):
    shared = [prose(n) for n in (window - 1, window, window + 1, 2 * window, 400)]
    texts = odd_texts()
    for _ in range(150):
        parts = []
        for _ in range(RNG.integers(1, 5)):
            passage = shared[RNG.integers(len(shared))]
            start = RNG.integers(0, max(1, len(passage) - window)) if RNG.random() < 0.5 else 0
            parts += passage[start:] if RNG.random() < 0.7 else prose(RNG.integers(0, 90))
        texts.append("\n ".join(parts))
    want = removed_words(dict(enumerate(texts)), window)
    got = repeated_passages.drop_repeated_passages(frame(spark, texts), window).collect()
    assert len(got) == len(texts)
    for r in got:
        kept, n = want[r.doc_id]
        assert (r.text or "", r.n_words, r.n_removed) == (" ".join(kept), n, n - len(kept)), r.doc_id
    assert sum(r.n_removed > 0 for r in got) > 50


def test_texts_that_share_an_id_are_one_document(spark):
    passage = " ".join(prose(60))
    rows = [(1, passage), (1, passage), (1, passage + " more"), (2, passage), (None, passage)]
    got = repeated_passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (1, 0), (1, 0), (1, 0), (2, 60)]


def plain_manifest(rows):
    """Roots and proofs by building every level as a list."""
    def up(nodes):
        proofs, at = [[] for _ in nodes], list(range(len(nodes)))
        while len(nodes) > 1:
            runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
            for leaf, i in enumerate(at):
                run = runs[i // 8]
                proofs[leaf] += run[:i % 8] + run[i % 8 + 1:]
            at, nodes = [i // 8 for i in at], [hexed("".join(r)) for r in runs]
        return nodes[0], proofs

    def leaf(r):
        values = [r.doc_id, r.source, r.lang, r.n_chars, r.text]
        return hexed("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    groups = {}
    for r in sorted(rows, key=lambda r: r.doc_id):
        groups.setdefault(r.lang, []).append(r)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: up([leaf(r) for r in groups[g]]) for g in order}
    root, above = up([tops[g][0] for g in order])
    return {r.doc_id: (leaf(r), tops[g][0], root, hexed("".join(tops[g][1][i] + above[k])))
            for k, g in enumerate(order) for i, r in enumerate(groups[g])}


@pytest.mark.parametrize("n, levels", [(1, 4), (9, 4), (700, 2)])
def test_manifest_matches_levels_built_as_lists(spark, table, n, levels):
    docs = frame(spark, (odd_texts() + [f"Text {i}" if i % 4 else f"text {i}" for i in range(n)])[-n:])
    rows, got = docs.collect(), jobs.dataset_manifest(spark, table(docs), levels).collect()
    want = plain_manifest(rows)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == want and len(got) == n
    changed = {r.doc_id for r in rows if zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in r.text or "")}
    assert {r.doc_id for r in got if not r.verified} == changed == {r.doc_id for r in got if r.folded_root != r.root}


def test_manifest_of_no_rows_and_of_repeated_rows(spark):
    leaves = frame(spark, ["a", "b"]).select("doc_id", "lang", "root", F.sha2("text", 256).alias("leaf"))
    assert manifest.prove(leaves.limit(0)).collect() == []
    twice = manifest.prove(leaves.union(leaves)).select("*", manifest.fold(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert len(twice) == 4 and all(r.folded == r.root for r in twice)


def test_fill_in_middle_matches_slices(spark, monkeypatch):
    monkeypatch.setattr(fill_in_middle, "PIECE_CHARS", 1000)
    texts = odd_texts() + [" ".join(prose(RNG.integers(0, 40))) for _ in range(300)]
    docs = frame(spark, texts)
    got = fill_in_middle.rearrange(docs).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    for r in got:
        text = texts[r.doc_id] or ""
        h = [int(hexed(f"1:{r.doc_id}")[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        form = "plain" if not text or "<S>" in text or h[2] % 100 >= 90 else "spm" if h[3] % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"}[form]
        lengths = (None, None) if form == "plain" else (a, b - a)
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == (len(text), form, *lengths, output)
        assert (r.output_sha256, r.restored_sha256) == (hexed(output), hexed(text))
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_fill_in_middle_keeps_repeated_rows_and_rows_without_id(spark):
    rows = [(1, "one text"), (1, "one text"), (1, "another"), (None, "no id"), (None, None)]
    got = fill_in_middle.rearrange(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.restored_sha256 for r in got) == sorted(hexed(t or "") for _, t in rows)
    assert fill_in_middle.rearrange(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_jobs_return_one_digest_for_each_document(spark, table):
    texts = odd_texts() + [" ".join(prose(70))] * 2
    folder = table(frame(spark, texts))
    assert {r.doc_id: r.kept_sha256 for r in jobs.repeated_passage_removal(spark, folder).collect()} == {
        i: hexed(" ".join(kept)) for i, (kept, _) in removed_words(dict(enumerate(texts)), 50).items()}
    assert {r.doc_id: r.restored_sha256 for r in jobs.fill_in_middle_texts(spark, folder).collect()} == {
        i: hexed(t or "") for i, t in enumerate(texts)}
