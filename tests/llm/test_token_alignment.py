"""Token alignment against a direct walk over both token lists, on texts made up here."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from rentsignal.llm import token_alignment as A

TEXTS = ["The tenant's lease ends in 2031.", "the the the the", "Straße, naïve café — 漢字 🙂", "<|endoftext|> <s> <unk> <0x0A>", "a\r\n\n b\t\tc  ",
         " leads and trails ", " " * 5000 + "x", "x" * 3000, "1234567890" * 3, None, "", "holds ▁ itself", "\u0000​"]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def walked(texts, byte_bpe, pieces):
    """Ids, groups and links of each text, by going along both token lists byte by byte."""
    first, second = Tokenizer.from_file(byte_bpe), sentencepiece.SentencePieceProcessor(model_file=pieces)
    first.encode_special_tokens = True
    alphabet, out = A.byte_alphabet(), []
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        sides = [[(i, bytes(alphabet[c] for c in first.id_to_token(i))) for i in a],
                 [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in b]]
        if any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides if side):
            sides = [[], []]
        owners = [[(i, n) for n, (i, token) in enumerate(side) for _ in token] for side in sides]
        links = list(dict.fromkeys(zip(*owners)))
        ends = [{sum(len(t) for _, t in side[:n + 1]) for n in range(len(side))} for side in sides]
        groups, start = [], 0
        for end in sorted(ends[0] & ends[1]):
            groups.append("|".join(",".join(str(i) for i, _ in dict.fromkeys(side[start:end])) for side in owners))
            start = end
        out.append((len(sides[0]), len(sides[1]), groups, [(x[0], y[0]) for x, y in links]))
    return out


def test_equals_a_direct_walk(spark, paths):
    rows = [(i, t, 0) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], 0)]  # one row twice
    found = A.align_documents(spark.createDataFrame(rows, "doc_id long, text string, row int"), *paths).collect()
    want = walked([t for _, t, _ in rows], *paths)
    counts = Counter(pair for *_, links in want for pair in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    expected = [(i, n_a, n_b, len(groups), len(links), sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links),
                 hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for (i, _, _), (n_a, n_b, groups, links) in zip(rows, want)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert [e[1] for e in expected[9:12]] == [0, 0, 0] and all(e[1] for e in expected[:9])


def test_empty_table(spark, paths):
    assert A.align_documents(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0
