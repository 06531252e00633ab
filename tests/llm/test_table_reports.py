"""Every column of the reports on whole tables against plain Python, and the corpus pipeline from
end to end. All texts, credentials, pages and chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm import chat, packing, secrets, tokens, urls

WORDS = "the of and river stone cloud walks under bright seven lamp quiet orange paper north window is to on".split()
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ing"]) for _ in range(n))


PASSAGE = prose(100, 30)
SECRET = "password = hunter2hunter2"
TEXTS = [
    None, "", " \n", "é🙂日本 " * 40, prose(1, 60) + PASSAGE, PASSAGE + "é" + prose(2, 60), prose(3, 50) + PASSAGE[9:90] + "🙂" + PASSAGE,
    f"🙂 {SECRET} AKIA{'Z9' * 8} AKIASHORT {'0af' * 9}", 'Api_Key": "abc/def+ghi.jkl" token=short ' + "e" * 15, "<|endoftext|> a  b\n\n c",
    "ghp_" + "a1B2" * 9 + " xoxb-123456789012", prose(4, 5000), "the same line\n" * 12,
]


def sha(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(str(root / "documents.parquet"))
    return str(root)


@pytest.fixture(scope="module")
def bpe():
    """Ids of a text and its end mark, by another tokenizer library."""
    tokenizer = Tokenizer.from_file(os.path.join(os.path.dirname(tokens.ranks_path()), "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_secrets_of_a_table(spark, folder):
    def spans(text, rules):
        found = []
        for rank, rule in enumerate(rules):
            for m in re.finditer(rule.pattern, text or ""):
                if len(m[rule.group]) >= rule.min_length:
                    found.append((m.start(), rank, f"{rule.kind}:{m.start()}:{m.end()}"))
        return [span for *_, span in sorted(found)]

    got = {r.doc_id: r for r in secrets.document_secrets(spark, folder).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        base = spans(text, secrets.BASE_RULES)
        counts = [sum(s.startswith(kind) for s in base) for kind in ("assign", "access", "hex")]
        want = (i, *counts, sha(",".join(base)), ",".join(spans(text, secrets.RULES)))
        assert tuple(got[i]) == want
    assert (got[7].n_assign, got[7].n_access, got[7].n_hex) == (1, 1, 1) and got[10].spans.count(":") == 4


def test_tokens_of_a_table(spark, folder, bpe):
    ids = [np.array(bpe(t)[:-1], "<u4") for t in TEXTS]
    want = [(i, len(v), sha(v.tobytes()), sha(t or "")) for i, (t, v) in enumerate(zip(TEXTS, ids))]
    assert sorted(map(tuple, tokens.document_tokens(spark, folder).collect())) == want


def test_pieces_cover_documents_in_order_and_only_long_ones_are_cut(spark, folder, bpe):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in packing.packed_documents(spark, folder).collect():
        pieces[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    assert sorted(pieces) == list(range(len(TEXTS)))
    for i, held in pieces.items():
        ids, held = np.array(bpe(TEXTS[i]), "<u4"), sorted(held, key=lambda p: p.piece)
        ends = np.cumsum([p.length for p in held]).tolist()
        assert [p.piece for p in held] == list(range(len(held))) and [p.start for p in held] == [0, *ends[:-1]]
        assert ends[-1] == len(ids) and len(held) == -(-len(ids) // 2048)
        assert all(p.length == 2048 for p in held[1:])
        assert all(zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32 for p in held)
    assert len(pieces[11]) > 1
    for held in sequences.values():
        ends = [offset + length for offset, length in sorted(held)]
        assert [offset for offset, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_verdict_on_every_page(spark, tmp_path):
    rng = random.Random(8)
    parts = [["http", "HTTPS", "", "a b"], ["://", "://", "://", ":/", ""], ["", "www.", "x.www.", "é.", "not"],
             ["example.com", "EXAMPLE.com", "site.net", "net", "com", "a.org", "com.org"], ["", ":80", "."],
             ["", "/", "/en", "/en/", "/EN/", "/es/a", "/fr/://net/es/", "/en/\n"], ["", "?/en/", "#", "?a#b"]]
    pages = [(i, "".join(map(rng.choice, parts)), "") for i in range(3000)] + [(3000, None, None), (3001, "", "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))

    def judge(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
        fits = [r for r in urls.DEFAULT_RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        return (host, path, best.host + best.path, best.verdict) if best else (host, path, None, "allow")

    want = [(i, *judge(url)) for i, url, _ in pages]
    assert sorted(map(tuple, urls.page_verdicts(spark, str(tmp_path)).collect())) == want
    assert {w[3] for w in want} == {None, "com/", "example.com/en/", "www.example.com/en/", "net/es/", "net/fr/"}


def test_chats_against_all_pairs(spark, tmp_path):
    rng = random.Random(4)
    said = [("user", "hi"), ("user", None), ("assistant", "yes"), (None, "<|im_end|>no"), ("system\n", "")]
    talks = {i: [rng.choice(said) for _ in range(rng.randrange(1, 5))] for i in range(300)}
    rows = [(i, k, *turn) for i, talk in talks.items() for k, turn in enumerate(talk)]
    table = spark.createDataFrame(rows + rows[:20], "conv_id long, turn long, role string, text string")
    table.write.parquet(str(tmp_path / "conversations.parquet"))
    blank = lambda s: re.sub(r"<(\|im_(?:start|end)\|>)", r"< \1", s or "")
    want = []
    for i, talk in talks.items():
        longer = any(len(t) > len(talk) and t[: len(talk)] == talk for t in talks.values())
        if not longer and not any(talks[j] == talk for j in range(i)):
            text = "".join(f"<|im_start|>{blank(r).replace(chr(10), ' ')}\n{blank(t)}<|im_end|>\n" for r, t in talk)
            want.append((i, len(talk), text))
    assert sorted(map(tuple, chat.chat_texts(spark, str(tmp_path)).collect())) == want and len(want) < 250


def test_pipeline_from_documents_to_sequences(spark, tmp_path, bpe):
    pipeline = pytest.importorskip("corpus_pipeline")
    near = prose(20, 200)
    texts = {
        1: near, 2: near + " stone", 3: near, 4: prose(21, 80) + "\n" + PASSAGE, 5: PASSAGE + "\n" + prose(22, 80),
        6: f"{prose(23, 40)}\n{SECRET}\n{prose(24, 40)}", 7: "### " * 50, 8: None, 9: "too short",
    }
    rows = [(i, t, None, "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    left = {
        1: near, 4: texts[4], 5: texts[5].removeprefix(PASSAGE), 6: texts[6].replace("hunter2hunter2", "[REDACTED]"),
    }
    want = sorted((i, len(bpe(t)), zlib.crc32(np.array(bpe(t), "<u4").tobytes())) for i, t in left.items())
    ledger = str(tmp_path / "ledger")
    for _ in range(2):
        packed = pipeline.run(spark, str(tmp_path), ledger)
        assert sorted(map(tuple, packed.select("doc_id", "length", "ids_crc32").collect())) == want
        # A second run finds all contents in the ledger and scans none again.
        assert spark.read.parquet(ledger).count() == len(left)
    assert packed.agg(F.count_distinct("sequence_id")).first()[0] == 1
