"""Token links against comparing every two tokens of a text."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from playmart.llm import alignment

TEXTS = [
    "The quick brown fox doesn't jump.", "The quick brown fox", "The quick brown fox", None, "", " ", "  two  spaces \n\t",
    "<|endoftext|> <s> </s> <0x41> \x00", "Größe ½ ﬁ 漢字 👍🏽 é", "▁ stands for a space", "x" * 3000, " " * 2000,
]


def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(tokens):
    out, at = [], 0
    for i, data in tokens:
        out.append((i, at, at + len(data)))
        at += len(data)
    return out


def both_tokens(text):
    """(id, from, to) of the tokens of both tokenizers, or none if they don't give the text back."""
    a, b = Tokenizer.from_file(paths()[0]), sentencepiece.SentencePieceProcessor(model_file=paths()[1])
    a.encode_special_tokens = True
    if not text:
        return [], []
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in plain]
    byte = {chr(x): x for x in plain} | {chr(256 + k): x for k, x in enumerate(hidden)}
    found = a.encode(" " + text, add_special_tokens=False)
    a_tokens = [(i, bytes(byte[c] for c in t)) for i, t in zip(found.ids, found.tokens, strict=True)]
    b_tokens = [
        (i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
        for i in b.encode(text)
    ]
    if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a_tokens, b_tokens)):
        return [], []
    return spans(a_tokens), spans(b_tokens)


def table(spark, texts):
    return spark.createDataFrame([(None if i == 5 else i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, pairs int")


def test_summary_equals_brute_force(spark):
    tokens = [both_tokens(t) for t in TEXTS]
    links = [[(i, j) for i, _, x in a for j, _, y in b if x == y] for a, b in tokens]
    count = Counter(pair for some in links for pair in some)
    highest = {j: max(n for (_, k), n in count.items() if k == j) for _, j in count}
    want = []
    for doc, ((a, b), some) in enumerate(zip(tokens, links, strict=True)):
        cuts = sorted({y for *_, y in a} & {y for *_, y in b})
        groups = ";".join(
            "|".join(",".join(str(i) for i, x, y in side if lo <= x and y <= hi) for side in (a, b))
            for lo, hi in zip([0, *cuts], cuts, strict=False)
        )
        sums = sum(count[p] == highest[p[1]] for p in some), sum(count[p] for p in some)
        digest = sha256(groups.encode()).hexdigest() if a else ""
        want.append((None if doc == 5 else doc, len(a), len(b), len(cuts), len(some), *sums, digest))
    assert [len(a) > 0 for a, _ in tokens].count(True) >= 8
    got = alignment.alignment_summary(table(spark, TEXTS), *paths()).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("kind", alignment.LINKS)
def test_links_equal_brute_force(spark, kind):
    texts = [t for t in TEXTS if not t or len(t) < 100]
    got = {r.doc_id: r for r in alignment.align(table(spark, texts), *paths(), kind).collect()}
    for doc, text in enumerate(texts):
        a, b = both_tokens(text)
        cuts = sorted({y for *_, y in a} & {y for *_, y in b})
        group = lambda end: sum(c < end for c in cuts)
        shared = {
            "bytes": lambda s, t: max(0, min(s[2], t[2]) - max(s[1], t[1])),
            "ends": lambda s, t: int(s[2] == t[2]),
            "groups": lambda s, t: int(group(s[2]) == group(t[2])),
        }[kind]
        want = [(i, j, n) for i, s in enumerate(a) for j, t in enumerate(b) if (n := shared(s, t))]
        row = got[None if doc == 5 else doc]
        assert (row.a_ids, row.b_ids) == ([i for i, *_ in a], [i for i, *_ in b])
        assert [tuple(x) for x in row.links] == want


def test_very_long_white_space_and_empty_table(spark):
    row = alignment.alignment_summary(table(spark, [" " * 1_500_000]), *paths()).first()
    assert row.n_a > 0 and row.n_links == row.n_groups > 0
    assert alignment.alignment_summary(table(spark, TEXTS[:1]).limit(0), *paths()).count() == 0
