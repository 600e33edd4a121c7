"""Token alignment against the usual libraries and plain loops over all pairs of tokens."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from panelcast.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, alignment.RANK_FILE), os.path.join(FOLDER, alignment.PIECE_FILE)
TEXTS = ["Hello world, tokenizers differ.", "hello  world\n\n\tx ", "ñandú 東京 🙂🙂's 12345", None, "", " ", "a▁b", "x" * 5000,
         "<|endoftext|></s><unk>", "Hello world, tokenizers differ.", "don't\0stop", "word " * 3000, "　é é"]


def spans(tokens):
    """Start and end of each token."""
    ends = [0]
    for t in tokens:
        ends.append(ends[-1] + len(t))
    return list(zip(ends, ends[1:]))


def plain_alignment(texts):
    usual = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    usual.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    # The byte that each character of the vocabulary stands for, found by encoding single characters.
    of_char = {ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0][k]: b
               for c in [*map(chr, range(0x800)), *(chr(k) for k in range(0x800, 0x110000, 0x1000) if not 0xD800 <= k < 0xE000)]
               for k, b in enumerate(c.encode())}
    docs = []
    for text in texts:
        a, b = [], []
        if text:
            ids = usual.encode(" " + text, add_special_tokens=False).ids
            a = [(i, bytes(of_char[c] for c in usual.id_to_token(i))) for i in ids]
            b = [(i, alignment.piece_bytes(model, i)) for i in model.encode(text)]
            if {b"".join(t for _, t in side) for side in (a, b)} != {(" " + text).encode()}:
                a, b = [], []
        at_a, at_b = spans([t for _, t in a]), spans([t for _, t in b])
        links, first = [], 0
        for (i, _), (s, e) in zip(a, at_a):
            while first < len(b) and at_b[first][1] <= s:
                first += 1
            k = first
            while k < len(b) and at_b[k][0] < e:
                links.append((i, b[k][0]))
                k += 1
        ends = sorted({e for _, e in at_a} & {e for _, e in at_b})
        groups = [[[], []] for _ in ends]
        for side, (tokens, at) in enumerate(((a, at_a), (b, at_b))):
            g = 0
            for (i, _), (_, e) in zip(tokens, at):
                groups[g][side].append(str(i))
                g += e == ends[g]
        docs.append((len(a), len(b), ends, links, ";".join("|".join(",".join(side) for side in g) for g in groups)))
    count = Counter(pair for d in docs for pair in set(d[3]))
    top = Counter()
    for (i, _), n in count.items():
        top[i] = max(top[i], n)
    for n_a, n_b, ends, links, groups in docs:
        yield (n_a, n_b, len(ends), len(links), hashlib.sha256(groups.encode()).hexdigest() if n_a else "",
               sum(count[p] == top[p[0]] for p in links), sum(count[p] for p in links))


@pytest.mark.parametrize("parts", [1, 4])
def test_equals_plain_alignment(spark, parts):
    table = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, links string")
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokens(table.repartition(parts), *FILES).collect()}
    assert got == dict(enumerate(plain_alignment(TEXTS)))


def test_empty_table(spark):
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0
