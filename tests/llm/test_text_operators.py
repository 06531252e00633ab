"""The text operators against plain versions, on small rows made up for the tests: NULLs,
empty and long texts, ties, repeated rows, and columns whose names clash with results."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import archive, chat, neardup, packing, quality, secrets, tokens, urls, vectors
from loglens.session import new_work_path

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = "the of and river stone cloud walks under bright seven lamp quiet orange paper north window".split()


def prose(seed: int, n: int) -> str:
    """Made-up text."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ing", "ed"]) for _ in range(n))


BASE = prose(1, 120)
TEXTS = [
    None, "", "  \n\t ", "one", "two words", BASE, BASE, BASE.upper(), BASE.replace("river", "rivers", 1),
    prose(2, 30) + "\n" + BASE[:200] + "\n" + prose(3, 30), "same line here\n" * 9, "日本語 é🙂 " * 30, prose(4, 6000),
    "### $$$ %%% " * 20, prose(5, 90) + " password = hunter2hunter2 " + "ab12" * 9,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with result names among their other columns, one row repeated."""
    rows = [(i, t, "x", -1, True) for i, t in enumerate(TEXTS)] + [(5, BASE, "x", -1, True), (None, BASE, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string, n_words int, kept boolean").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def collected(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_quality_measures(docs, empty):
    def measure(text):
        words = SPACE.findall(text or "")
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
        lines = [line for line in (text or "").split("\n") if SPACE.search(line)]
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed

    want = sorted([(i, *measure(t)) for i, t in [*enumerate(TEXTS), (5, BASE), (None, BASE)]], key=repr)
    scored = quality.score_documents(docs)
    assert collected(scored, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == want
    good = quality.keep_good(docs)
    assert good.columns == docs.columns and good.count() == scored.where("kept").count() > 0
    assert quality.score_documents(empty).count() == 0
    assert not scored.where("doc_id = 13 AND kept").count()


# Invented credentials.
SECRETS = [
    None, "", 'a password: "s3cretS3cret!" b', "secret=token:abcdefghijklmnop", "Token = " + "x" * 12, "api_key=short",
    "AKIA" + "A1" * 7 + " AKIASHORT", "f" * 15 + " " + "0a" * 8, "🙂 apikey=" + "ab12" * 4 + " " + "12ab" * 5, "ab12" * 5 + "\n" * 3,
]


def test_secret_spans_and_ledger(spark, tmp_path):
    def spans(text):
        text = text or ""
        assign = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[1]) >= 12]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        return sorted(found)

    ledger = str(tmp_path / "ledger")
    first = spark.createDataFrame([(i, t) for i, t in enumerate(SECRETS[:6])], "path int, text string")
    assert secrets.scan_history(first, ledger).count() == 6
    whole = spark.createDataFrame([(i, t) for i, t in enumerate(SECRETS + SECRETS[-1:])], "path int, text string")
    found = {r.path: [(s.start, s["rank"], s.end) for s in r.findings] for r in secrets.scan_history(whole, ledger).collect()}
    assert found == {i: spans(t) for i, t in enumerate(SECRETS + SECRETS[-1:])}
    # NULL and "" are one content, and each content is in the ledger once.
    assert spark.read.parquet(ledger).count() == len({t or "" for t in SECRETS})
    masked = secrets.redact_documents(whole, ledger)
    assert masked.columns == whole.columns and masked.count() == 11
    assert not secrets.scan_history(masked, ledger).where(F.size("findings") > 0).count()
    assert secrets.scan_history(whole.where("false"), ledger).count() == 0


def test_no_part_of_a_private_key_is_left(spark):
    # Invented keys: random bytes between the lines of a PEM file, one with a match of another rule.
    body = base64.encodebytes(random.Random(6).randbytes(20_000)).decode().replace("\n", "")
    lines = [body[i : i + 64] for i in range(0, len(body), 64)]
    lines[3] = "0a" * 16 + lines[3][32:]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF00FF\n\n"
    keys = [
        "\n".join([begin, *lines, end]), "\r\n".join([begin, *lines, end]), "\\n".join([begin, *lines, end]),
        begin + "\n" + headers + "\n".join([*lines, end]), "\n".join([begin, *lines]), "\\n".join([begin, *lines]),
        begin + "\n" + headers + "\n".join(lines), " ".join([begin, *lines]), "\n  ".join([begin, *lines[:9]]),
    ]
    texts = [f"a note\n{key}\n\n(the end)" for key in keys] + [f"{keys[4]}\n(then)\n{keys[0]}", f"the line {begin} opens a key"]
    table = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    rows = table.select("id", secrets.redact(F.col("text")).alias("text"), secrets.find_secrets(F.col("text")).alias("found"))
    got = {r.id: (r.text, [(s.start, s.end) for s in r.found if s.kind == "private_key"]) for r in rows.collect()}
    for i, key in enumerate(keys):
        assert got[i] == ("a note\n[REDACTED]\n\n(the end)", [(7, 7 + len(key))])
    assert got[len(keys)][0] == "[REDACTED]\n(then)\n[REDACTED]"
    assert got[len(keys) + 1][0] == "the line [REDACTED] opens a key"


def test_keys_that_begin_alike_are_masked_whole(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    # Invented keys with the same first 80 characters.
    keys = ["-----BEGIN PRIVATE KEY-----\n" + "MIIE" * 20 + c * 64 + "\n-----END PRIVATE KEY-----" for c in "abc"]
    docs = spark.createDataFrame([(i, key, len(key)) for i, key in enumerate(keys)], "doc_id long, text string, n_chars int")
    assert {r.text for r in pipeline.repeated_passages(spark, docs, "").collect()} == {"[REDACTED]"}


def test_only_maximal_conversations_are_rendered(spark):
    # Made-up turns: 2 continues 1, 3 repeats 2, 4 differs at once, 5 has a NULL text.
    talks = {1: ["hi", "yes"], 2: ["hi", "yes", "go"], 3: ["hi", "yes", "go"], 4: ["yes", "hi"], 5: ["hi", None], None: ["x"]}
    rows = [(c, i, "user" if i % 2 == 0 else None, t, 0) for c, ts in talks.items() for i, t in enumerate(ts)]
    turns = spark.createDataFrame(rows + rows[:2], "conv_id long, turn long, role string, text string, at int")
    got = {r.conv_id: (r.n_turns, r.text) for r in chat.format_conversations(turns).collect()}
    assert {c: n for c, (n, _) in got.items()} == {2: 3, 4: 2, 5: 2}
    assert got[4][1] == "<|im_start|>user\nyes<|im_end|>\n<|im_start|>\nhi<|im_end|>\n"
    assert chat.format_conversations(turns.where("false")).count() == 0


def shingle_set(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicates(spark, docs, empty):
    near = [BASE.replace(w, w + "x", 1) for w in WORDS[:9]]
    ids = list(range(len(TEXTS) + len(near)))
    sets = {i: shingle_set(t, 3) for i, t in zip(ids, TEXTS + near)}
    component = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                union = len(sets[a] | sets[b])
                if union and 100 * len(sets[a] & sets[b]) >= 85 * union:
                    component[a] = min(component[a], component[b])
    more = spark.createDataFrame(list(zip(ids, TEXTS + near)), "doc_id long, text string")
    found = neardup.near_duplicates(more, words=3, percent=85)
    assert collected(found, "doc_id", "n_shingles", "component_id", "kept") == sorted(
        [(i, len(sets[i]), component[i], component[i] == i) for i in ids], key=repr
    )
    left = neardup.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert Counter(r.text for r in left.collect())[BASE] == 2  # the first one, and the row without an id
    assert neardup.near_duplicates(empty).count() == 0


def test_single_partners_in_a_large_group(spark):
    # Made-up pages of one template, each with four words of its own; pairs share those four.
    rng = random.Random(8)
    template = [f"w{i}" for i in range(200)]

    def edited(page, places, name):
        return [f"{name}.{i}" if i in places else word for i, word in enumerate(page)]

    pages = [edited(template, rng.sample(range(2, 198, 3), 4), n) for n in range(1500)]
    partners = [edited(page, rng.sample(range(2, 198, 3), 3), f"again{n}") for n, page in enumerate(pages[:200])]
    sets = [shingle_set(" ".join(page), 3) for page in pages[:200] + partners]
    assert all(len(a & b) >= 0.9 * len(a | b) for a, b in zip(sets[:200], sets[200:]))
    docs = spark.createDataFrame([(i, " ".join(page)) for i, page in enumerate(pages + partners)], "doc_id long, text string")
    found = neardup.near_duplicates(docs, words=3, percent=90, block=16).where("NOT kept")
    assert collected(found, "doc_id", "component_id") == sorted([(1500 + n, n) for n in range(200)], key=repr)


def test_intersections_of_many_sets():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 9000, n).astype("u8")) for n in (1, 50, 9000, 20000, 300)]
    want = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    assert neardup.intersections(sets).tolist() == want


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((6, 16))
    rows = [(i, (base[i % 6] + rng.standard_normal(16) * 0.04 * (i % 5)).tolist(), i % 2) for i in range(60)]
    odd = [(60, None, 1), (61, [0.0] * 16, 1), (62, [float("nan")] * 16, 1), (63, [None] * 16, 1), (64, rows[0][1], None),
           (65, rows[0][1], 0), (66, [1.0, 2.0], 0), (67, [], 0)]
    table = spark.createDataFrame([(*r, 7) for r in rows + odd], "vec_id long, embedding array<double>, label int, n_links int")
    usable = rows + odd[5:7]
    linked = defaultdict(set)
    for a, x, la in usable:
        for b, y, lb in usable:
            if a != b and la == lb and len(x) == len(y) and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
                linked[a].add(b)
    component = {i: i for i in range(68)}
    for _ in range(68):
        for a, others in linked.items():
            component[a] = min([component[a], *(component[b] for b in others)])
    found = vectors.near_duplicate_vectors(table)
    assert collected(found, "vec_id", "n_links", "component_id") == sorted(
        [(i, len(linked[i]), component[i]) for i in range(68)], key=repr
    )
    assert sum(map(len, linked.values())) > 20
    assert vectors.near_duplicate_vectors(table.where("false")).count() == 0


def test_tokens_of_halves_join_exactly(docs, empty):
    path = tokens.ranks_path()
    tree, plain = tokens.Tokenizer(path, leaf=40), tokens.Tokenizer(path, leaf=1 << 40)
    rng = random.Random(5)
    odd = ["".join(rng.choice(" '\n\trevs1é日") for _ in range(300)) for _ in range(300)] + ["a" * 400, " " * 400, "don't 're" * 60]
    for text in odd + [t for t in TEXTS if t]:
        ids = plain.encode(text)
        assert tree.encode(text) == ids
        assert tree.decode(np.array(ids)) == text.encode()
    decoded = tokens.decode_documents(tokens.encode_documents(docs))
    assert sorted(bytes(r.bytes) for r in decoded.collect()) == sorted((t or "").encode() for t in [*TEXTS, BASE, BASE])
    assert tokens.encode_documents(empty).count() == 0


def test_packing_places_every_token_once(docs, empty):
    pieces = packing.pack_documents(docs, capacity=256).collect()
    bpe = tokens.tokenizer(tokens.ranks_path())
    sequences, whole = defaultdict(list), defaultdict(int)
    for p in pieces:
        ids = np.array(bpe.encode(TEXTS[p.doc_id] or "" if p.doc_id is not None else BASE) + [0], "<u4")
        assert zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32
        whole[p.doc_id] += p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    for held in sequences.values():
        ends = [a + n for a, n in sorted(held)]
        assert [a for a, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert whole[0] == 1 and whole[5] == 2 * whole[None]
    assert packing.pack_documents(empty).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plan_needs_few_sequences(seed):
    rng = np.random.default_rng(seed)
    lengths = np.where(rng.random(4000) < seed / 8, 777, rng.integers(1, [500, 1100, 1500, 2049][seed], 4000))
    places = packing.plan_sequences(np.bincount(lengths, minlength=2049))
    rooms, fitted = np.zeros(2049, int), 0
    for n in sorted(lengths, reverse=True):  # best fit, one piece at a time
        free = np.flatnonzero(rooms[n:])
        room = n + free[0] if len(free) else 2048
        fitted += not len(free)
        rooms[room] -= bool(len(free))
        rooms[room - n] += 1
    used = places["sequence"].max() + 1
    assert used <= fitted * 1.003 + 1


def test_url_rules(spark, monkeypatch):
    pages = [None, "", "no scheme.com/", "http://A.COM/x?y", "https://example.com/en/1", "http://www.example.com/en/", "ftp://x.net/fr",
             "http://x.net/fr/#a", "http://com", "http://notexample.com/en/", "://com/", "http://é.example.com/en/\nq"]
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(pages)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(table).collect()}
    assert got[0] == got[1] == got[2] == ("", "", None, "allow")
    assert got[3] == ("a.com", "/x", "com/", "allow") and got[8] == ("com", "", None, "allow")
    assert got[4][2:] == ("example.com/en/", "block") and got[5][2:] == ("www.example.com/en/", "allow")
    assert got[6][2:] == (None, "allow") and got[7][2:] == ("net/fr/", "block") and got[9][2:] == ("com/", "allow")
    assert got[11][1:] == ("/en/\nq", "example.com/en/", "block")
    assert urls.judge_urls(table.where("false")).count() == 0


def test_equal_digests_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr(urls, "_digest", lambda text: len(text))
    (tmp_path / "rules").write_bytes(urls.pack_rules([urls.UrlRule("block", h) for h in ("aa", "bb", "cc", "dddd")]))
    table = urls.RuleTable(str(tmp_path / "rules"))
    found = table.find(["bb/", "xx/", "cc/", "dddd/", "eeeeee/"])
    assert [table._text(int(i)).decode() if i >= 0 else None for i in found] == ["bb/", None, "cc/", "dddd/", None]


def test_archives_round_trip(spark):
    pages = [(1, "http://a/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b/\r\nX: 1", None), (4, "http://c/", ""), (5, "http://d/", "a\r\n\r\nb"),
             (5, "http://d/", "a\r\n\r\nb"), (None, "http://e/", "<p>é</p>")]
    table = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, archive int")
    folder = new_work_path(spark, "test-archives")
    index = archive.write_archives(table, folder, archive_bytes=8)
    read = archive.read_records(index, folder).collect()
    text = lambda r: None if r.payload is None else bytes(r.payload).decode()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to, text(r)) for r in read) == [
        (0, "revisit", 2, None), (1, "revisit", 2, None), (2, "response", None, "<p>é</p>"), (3, "revisit", 4, None),
        (4, "response", None, ""), (5, "response", None, "a\r\n\r\nb"), (5, "response", None, "a\r\n\r\nb"),
    ]
    for r in read:
        data = ({p: h for p, _, h in pages}[r.page_id] or "").encode()
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode() and r.payload_bytes == len(data)
    assert archive.write_archives(table.where("false"), new_work_path(spark, "test-archives")).count() == 0
