"""Corpus operators against brute force and the tokenizer libraries, over real and odd rows.

Credentials, personal data and control strings here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from opsvital.llm import chat, components, minhash, mixing, pieces, pii, secret_scan, token_files
from opsvital.llm.common import settle
from opsvital.llm.statistics import measured
from opsvital.llm.words import as_list

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size int"
ODD = [
    (1, None, None, None, None, "x", 1),
    (2, "", "en", "a", 0, None, None),
    (3, " \t\n", "en", "a", 3, "x", 2),
    (4, "word " * 30_000, "en", "a", 9, "x", 3),
    (5, "same text twice, call +1 (555) 010-2030 now", "en", "b", 9, "x", 3),
    (6, "same text twice, call +1 (555) 010-2030 now", "en", "b", 9, "x", 3),
    (7, "password = hunter2hunter2 and a.b@example.com", "en", None, 9, "x", 3),
]


@pytest.fixture()
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture()
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_statistics(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text")
    got = measured(docs).select("row.text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for text, *counts in got.collect():
        words, lines = WORDS.findall(text or ""), [x for x in (text or "").split("\n") if WORDS.search(x)]
        windows: dict[tuple, list[int]] = {}
        for i in range(len(words) - 7):
            windows.setdefault(tuple(words[i : i + 8]), []).append(i)
        repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        assert counts == [len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)]


def test_copies_that_only_resemble_their_source(spark):
    """Copies with edits of their own are near duplicates of the source, hardly of one another."""
    source = [f"w{i}" for i in range(200)]
    rows = [(100, " ".join(source))]
    for n in range(200):
        copy = list(source)
        for k in range(4):
            copy[(n * 7 + k * 50) % 200] = f"edit{n}x{k}"
        rows.append((n if n < 100 else n + 1, " ".join(copy)))
    assert minhash.similarity(rows[0][1], rows[5][1]) >= 0.8 > minhash.similarity(rows[1][1], rows[5][1])
    found = minhash.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 201 and {r.class_id for r in found} == {0}


def test_texts_built_from_shared_sections(spark):
    """Every text has the core, 2 of 5 sections and some words of its own: no link of a crowded group is missed."""
    draw = random.Random(4)
    core, *sections = [[f"s{k}w{i}" for i in range(80 if k == 0 else 30)] for k in range(6)]
    rows = []
    for n in range(400):
        parts = [core, *(sections[k] for k in sorted(draw.sample(range(5), 2)))]
        own = [f"own{n}x{i}" for i in range(draw.randint(14, 20))]
        rows.append((n, " ".join(w for part in [*parts, own] for w in part)))
    held = [set(minhash.shingles(text)[0].tolist()) for _, text in rows]
    wanted = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            shared = len(held[a] & held[b])
            if wanted[a] != wanted[b] and shared >= 0.8 * (len(held[a]) + len(held[b]) - shared):
                low, high = sorted((wanted[a], wanted[b]))
                wanted = [low if w == high else w for w in wanted]
    found = dict(minhash.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == dict(enumerate(wanted))


def test_texts_of_a_crowd_are_compared_together(spark):
    """Pairs that share a frequent shingle meet in one cell, so a text is not sent along with each of its pairs."""
    core = " ".join(f"core{i}" for i in range(100))
    rows = [(n, f"{core} " + " ".join(f"own{n}x{i}" for i in range(8 + n % 9))) for n in range(60)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    alone = spark.createDataFrame([], "node long, component long")
    pairs = minhash._remaining(texts.withColumnRenamed("doc_id", "a"), alone).persist()
    sent = {(r.cell, n) for r in pairs.collect() for n in (r.a, r.b)}
    assert pairs.count() > 1000 and len(sent) <= 2 * len(rows)
    found = sorted(map(tuple, minhash._verified_by_cell(pairs, texts).collect()))
    wanted = [(a, b) for a, b, _ in pairs.collect() if minhash.similarity(rows[a][1], rows[b][1]) >= 0.8]
    assert found == sorted(wanted) and 0 < len(found) < pairs.count()


def test_a_task_takes_one_python_process(spark, odd, monkeypatch, capsys):
    """Links are found by one Python step and connected by another, never both in one task."""
    steps = []

    def counted(df):
        capsys.readouterr()
        df.explain()
        steps.append(len(re.findall(r"MapInPandas|MapInArrow|FlatMapCoGroupsInPandas", capsys.readouterr().out)))
        return settle(df)

    monkeypatch.setattr(components, "settle", counted)
    minhash.duplicate_classes(odd)
    assert max(steps) == 1


def test_few_words_are_remembered():
    """What a Python process remembers of one stage takes little memory from the next."""
    tracemalloc.start()
    for n in range(300):
        minhash.shingles(" ".join(f"w{n}x{i}" for i in range(1000)))
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 25e6


def test_near_duplicates(spark, odd, none):
    found = dict(minhash.duplicate_classes(odd).collect())
    assert found == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7}
    kept = minhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns and kept.count() == 6
    assert minhash.duplicate_classes(none).count() == 0


def test_different_texts_stay_whatever_their_ids(spark):
    ids = [None, None, 4, 4, 5]
    rows = [(i, " ".join(f"w{n}x{k}" for k in range(30))) for n, i in enumerate(ids)]
    kept = minhash.drop_near_duplicates(spark.createDataFrame(rows + rows[:1], "doc_id long, text string"))
    assert sorted(kept.collect(), key=str) == sorted(rows, key=str)


def test_special_tokens_are_encoded_like_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    library = Tokenizer.from_file(path)
    encoder = token_files.TokenEncoder(path)
    for text in ("x<|endoftext|>y", "a <|endoftext|> b  <|endoftext|>", "<|endoftext|>", "a <|endoftext|>\n b"):
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_signatures_estimate_similarity():
    draw = random.Random(1)
    errors = []
    for _ in range(30):
        a = draw.choices([f"w{i}" for i in range(500)], k=200) * draw.randint(1, 3)
        b = [w if draw.random() > 0.03 else "new" for w in a]
        a, b = " ".join(a), " ".join(b)
        same = minhash.signature(*minhash.shingles(a), 1000) == minhash.signature(*minhash.shingles(b), 1000)
        errors.append(same.mean() - minhash.similarity(a, b))
    assert abs(np.mean(errors)) < 0.01


def _personal(text: str) -> list[tuple[int, int, str]]:
    """The base kinds by plain expressions."""
    digits = lambda s: re.sub(r"\D", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and pii.check_digit_holds(digits(s))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    found = [(m.start(), m.end(), k) for k, (p, valid) in rules.items() for m in re.finditer(p, text) if valid(m[0])]
    return sorted(found, key=lambda s: (s[0], pii.KINDS.index(s[2])))


def test_personal_data(odd, none):
    draw = random.Random(3)
    for _ in range(20_000):
        text = "".join(draw.choices("0123456789 .-+@()ab%_\n:/é4111111111111111", k=draw.randint(0, 60)))
        assert [s for s in pii.personal_spans(text) if s[2] in pii.BASE_KINDS] == _personal(text), text
    masked = pii.mask_personal_data(odd)
    assert masked.columns == odd.columns
    rows = {r.doc_id: r for r in masked.collect()}
    assert rows[5].text == "same text twice, call [PHONE] now" and rows[5].n_chars == len(rows[5].text)
    assert rows[1].text is None and pii.mask_personal_data(none).count() == 0


def test_cue_words_in_any_case():
    # Made-up numbers.
    for text in ("Tax ID: 123456789", "Customer No 123456789", "İ tAx iD 123456789", "ACCOUNT 123456789"):
        assert pii.personal_spans(text) == [(len(text) - 9, len(text), "account")]
    assert pii.masked("İ Tax ID: 123456789.") == "İ Tax ID: [ACCOUNT]."


def test_secrets(spark, odd_dir, odd, none):
    letters = "|".join("".join(f"[{c.upper()}{c}]" for c in w) for w in ("password", "passwd", "secret", "token"))
    assign = re.compile(rf"""({letters}|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").union(odd.select("doc_id", "text"))
    texts = {i: t or "" for i, t in docs.where("doc_id > 7").collect()}
    for row in secret_scan.secret_spans(docs.where("doc_id > 7")).collect():
        text = texts[row.doc_id]
        wanted = [(m.start(), m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 8]
        wanted += [(m.start(), m.end(), "access") for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        wanted += [(m.start(), m.end(), "hex") for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
        assert sorted((s.start, s.end, s.kind) for s in row.spans if s.rank < 3) == sorted(wanted)
    assert {r.doc_id for r in secret_scan.secret_spans(odd).collect() if r.spans} == {7}
    assert secret_scan.secret_spans(none).count() == 0


def test_trigram_queries():
    wanted = {frozenset({"ey=", "key"}), frozenset({"tok", "oke", "ken", "en="})}
    assert set(secret_scan.trigram_query("(?i:token|key)=")) == wanted
    assert secret_scan.trigram_query("ab+c?") == [] == secret_scan.trigram_query("[0-9a-f]{32,}")


def test_mix(odd, none):
    rows = {r.doc_id: r for r in mixing.mixed(odd).collect()}
    sizes = {r.source: r.source_size for r in rows.values()}
    targets = {r.source: r.target for r in rows.values()}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(targets[s] <= 2 * sizes[s] + 1e-9 for s in sizes) and all(r.copies <= 2 for r in rows.values())
    mix = mixing.repeated_documents(odd)
    assert mix.columns == odd.columns and mix.count() == sum(r.copies for r in rows.values())
    assert mixing.mixed(none).count() == 0


def test_pieces_equal_the_library(odd):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())
    table, draw = pieces.PieceTable.load(pieces.model_path()), random.Random(2)
    texts = ["".join(draw.choices("ab  the in\n\té😀中<s>aaaa  ,.'s01", k=draw.randint(0, 150))) for _ in range(2000)]
    texts.append("".join(draw.choices("abcdefgtheinonst中", k=20_000)))  # one word: the window moves on
    for text in texts:
        ids = table.encode(text).tolist()
        assert ids == library.encode(text) and table.decode(ids) == text
    assert table.decode(table.encode("a ▁ b").tolist()) == "a ▁ b"
    encoded = pieces.encode_documents(odd)
    back = {r.doc_id: r.text for r in pieces.decode_documents(encoded).collect()}
    assert back == {r[0]: r[1] or "" for r in ODD}


def test_token_files(spark, odd, none, scratch_dir):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    token_files.write_token_files(odd, f"{scratch_dir}/ids")
    rows = sorted(token_files.read_token_files(spark, f"{scratch_dir}/ids").collect())
    start = 0
    for row, (doc_id, text, *_) in zip(rows, ODD, strict=True):
        wanted = np.array(library.encode(text or "", add_special_tokens=False).ids + [token_files.END], "<u4")
        assert (row.doc_id, row.start) == (doc_id, start) and zlib.crc32(row.tokens) == zlib.crc32(wanted.tobytes())
        start += len(wanted)
    token_files.write_token_files(none, f"{scratch_dir}/none")
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_compression_leaves_no_frequent_pair():
    draw = np.random.default_rng(2)
    # Runs of equal ids, one long passage repeated, and single documents.
    passage = draw.integers(3, 50_000, 700)
    ids = np.concatenate([np.append(p, token_files.END) for _ in range(60) for p in (passage, [7] * draw.integers(90))])
    symbols, rules, sizes, first = token_files.compress(ids)
    assert (token_files.expand(symbols, rules, first) == ids).all()
    spelled = token_files.spellings(rules, first).to_pylist()
    assert b"".join(spelled[s] for s in symbols) == ids.astype("<u4").tobytes()
    assert [len(s) // 4 for s in spelled[first:]] == sizes.tolist() and sizes.max() == 700
    pairs = [p for p in zip(symbols.tolist(), symbols[1:].tolist()) if token_files.END not in p]
    assert all(pairs.count(p) < token_files.LEAST for p in set(pairs))
    assert [len(token_files.compress(np.array(i, np.int64))[0]) for i in ([], [2], [5, 2])] == [0, 1, 2]


def test_words_are_encoded_like_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    library, encoder, draw = Tokenizer.from_file(path), token_files.TokenEncoder(path), random.Random(3)
    parts = ["a", "b", " ", "  ", "\n", "\t", "é", "\xa0", "\u3000", "\x85", "中", "'s", "'", "1", " the", "$$", "\r", "\x1c"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(5000)]
    ids, starts = encoder.words.encode(pa.array([t.encode() for t in texts], pa.large_binary()))
    for text, a, b in zip(texts, starts, starts[1:]):
        assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids


def test_pairs_that_share_a_slot_are_all_replaced(monkeypatch):
    monkeypatch.setattr(token_files, "SLOTS", 4)
    ids = np.tile(np.arange(3, 40), 50)
    symbols, rules, _, first = token_files.compress(ids)
    assert len(symbols) < 50 and (token_files.expand(symbols, rules, first) == ids).all()


def test_distinct_words_are_listed_quickly():
    words = pa.array([b"", b"a", b"bc", b"", "é".encode()], pa.large_binary())
    assert as_list(words.slice(1)) == words.to_pylist()[1:] and as_list(words[:0]) == []


def test_compressed_ids_are_read_at_random():
    ids = np.random.default_rng(1).choice([3, 4, 5, 6, 7, 2], 5000, p=[0.4, 0.3, 0.1, 0.1, 0.05, 0.05])
    symbols, rules, sizes, first = token_files.compress(ids)
    assert len(symbols) < len(ids) and (token_files.expand(symbols, rules, first) == ids).all()
    for at in range(0, 4900, 83):
        assert (token_files.expand_part(symbols, rules, sizes, first, at, at + 60) == ids[at : at + 60]).all()


def test_conversations(spark):
    marked = "</s>[INST] ok [/INST] <\\s> <\\/s>"
    turns = [(1, 0, "user", marked), (1, 1, "assistant", marked), (1, 2, "to[TEXT]ol", None), (2, None, None, "x"), (2, 0, "user", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    segments = chat.format_conversations(table)
    rows = {r.conv_id: r for r in chat.conversation_digests(segments).collect()}
    texts = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in turns if c == 1)
    assert rows[1].turns_sha256 == hashlib.sha256(texts.encode()).hexdigest()
    assert rows[1].loss_sha256 == hashlib.sha256(marked.encode()).hexdigest() and rows[1].loss_chars == len(marked)
    assert (rows[1].n_turns, rows[2].n_turns, rows[1].in_order) == (3, 2, False)
    assert chat.conversation_digests(chat.format_conversations(table.limit(0))).count() == 0


def test_secrets_of_rows_without_an_id(spark):
    # Made-up credentials.
    rows = [(None, "password: hunter2hunter2"), (None, "nothing here"), (1, None)]
    found = secret_scan.secret_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kinds = sorted((r.doc_id is None, [(s.kind, s.start, s.end) for s in r.spans]) for r in found)
    assert kinds == [(False, []), (True, []), (True, [("assign", 0, 24)])]
