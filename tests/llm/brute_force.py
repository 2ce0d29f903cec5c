"""Brute-force reference implementations of the corpus operators, and helpers that generate test data."""

import hashlib
import math
import os
import random
import re
import string
import zlib
from collections import Counter, defaultdict
from itertools import combinations

from vitrine.sources.tables import rows_to_dataframe

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
COMMON_WORDS = {
    "en": "the of and to a in is that it for".split(),
    "de": "der die und den von zu das mit sich für".split(),
}
SYLLABLES = "ba ce di fo gu hä je ki lo mu ña pe ri so tu ven win tor".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "a b",
    "A\tB",
    "É é ß 漢字 😀",
    "a\x00b \x1c c",
    "\n\n a \n a \n",
]


def prose(seed, n_words, language="en"):
    """Generate synthetic sentences in which about a third of the words are stop words of ``language``."""
    rng = random.Random(seed)
    tokens = []
    for _ in range(n_words):
        rare_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(COMMON_WORDS[language]) if rng.random() < 0.35 else rare_word
        word = word.capitalize() if not tokens or "." in tokens[-1] else word
        tokens.append(word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0])
    return "".join(tokens).rstrip()


def create_df(spark, rows, schema, partitions=3):
    return rows_to_dataframe(spark, rows, schema).repartition(partitions)


def documents(spark, texts, partitions=3):
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_df(spark, enumerate(texts), "doc_id bigint, text string", partitions)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    }


def repeated_spans(texts, width):
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + width]
        for data in encoded
        for start in range(len(data) - width + 1)
    )
    for data in encoded:
        spans = []
        for start in range(len(data) - width + 1):
            if window_counts[data[start : start + width]] > 1:
                if spans and start <= spans[-1]["end"]:
                    spans[-1]["end"] = start + width
                else:
                    spans.append({"start": start, "end": start + width})
        yield spans


def shingles(text, length=5):
    words = split_words((text or "").translate(LOWER_ASCII))
    return {
        " ".join(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def links(sets, threshold_percent=75, pairs=None):
    """Return the Jaccard similarity of each overlapping pair of sets that meets the threshold, keyed by index pair."""
    similarities = {}
    for a, b in combinations(range(len(sets)), 2) if pairs is None else pairs:
        intersection = len(sets[a] & sets[b])
        union = len(sets[a]) + len(sets[b]) - intersection
        if intersection and 100 * intersection >= threshold_percent * union:
            similarities[a, b] = intersection / union
    return similarities


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours, component_ids = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def mix_targets(sizes):
    """Allocate 150% of the total by source weights 3, 1, 2 (null last), redistributing any excess over a 2x cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[index % 3] for index, source in enumerate(sources)}
    capped = {}
    while True:
        uncapped = [source for source in sources if source not in capped]
        budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: budget * weights[source] / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: 2.0 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def one_edit_apart(a, b):
    a, b = sorted([a, b], key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    prefix_len = len(os.path.commonprefix([a, b]))
    return a[prefix_len:] == b[prefix_len + 1 :]


def spelling_groups(words, min_length=5, min_count=3):
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= min_length and n >= min_count
    }
    rows = {}
    for word, n in counts.items():
        neighbours = [
            other
            for other in counts
            if abs(len(other) - len(word)) <= 1 and one_edit_apart(word, other)
        ]
        most_frequent = min(
            neighbours, key=lambda other: (-counts[other], other), default=None
        )
        form = most_frequent if neighbours and counts[most_frequent] >= 2 * n else None
        rows[word] = {
            "word": word,
            "form": form,
            "n": n,
            "n_near": len(neighbours),
            "form_n": counts.get(form),
        }
    for word, row in rows.items():
        while rows[word]["form"] is not None:
            word = rows[word]["form"]
        row["root"] = word
    return list(rows.values())


def latin_words(text):
    return re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(LOWER_ASCII))


def importance_sample(docs, targets, percent=5):
    """Run importance sampling on ``(doc_id, text)`` pairs, materializing every feature and sorting all candidates."""

    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_ASCII)
        )

    def hash_ngrams(text):
        tokens = tokenize(text)
        ngrams = (
            " ".join(tokens[i : i + size])
            for size in (1, 2, 3)
            for i in range(len(tokens) - size + 1)
        )
        return [zlib.crc32(ngram.encode()) % 10_000 for ngram in ngrams]

    raw_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    raw_total = raw_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = (
        (target_counts[bucket] + 1)
        * raw_total
        / ((raw_counts[bucket] + 1) * target_total)
        for bucket in range(10_000)
    )
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    rows, candidates = [], []
    for doc_id, text in docs:
        weight = sum(log_ratios[bucket] for bucket in hash_ngrams(text))
        rows.append(
            {
                "doc_id": doc_id,
                "n_features": len(hash_ngrams(text)),
                "weight": weight,
                "score": None,
                "rank": None,
            }
        )
        if doc_id is not None:
            id_hash = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
            rows[-1]["score"] = weight + math.floor(
                -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
            )
            candidates += rows[-1:] * (len(tokenize(text)) >= 20)
    candidates.sort(key=lambda row: (-row["score"], row["doc_id"]))
    for rank, row in enumerate(candidates[: percent * len(candidates) // 100], 1):
        row["rank"] = rank
    return rows
