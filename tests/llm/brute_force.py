"""Brute-force reference implementations of the corpus operators. Each takes (id, text) rows."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(units, length: int) -> list:
    return [units[start : start + length] for start in range(len(units) - length + 1)]


def shingles(text: str | None, length: int) -> set:
    words = tuple(words_of(lowercase_ascii(text)))
    return set(windows(words, min(length, len(words)))) if words else set()


def find_connected_components(docs, length: int, threshold_percent: int) -> list[tuple]:
    """Return (id, shingle count, smallest id in the connected component) for each document."""
    shingle_sets = [shingles(text, length) for _, text in docs]
    components = [{index} for index in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and 100 * overlap
            >= threshold_percent
            * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and components[a] is not components[b]
        ):
            components[a] |= components[b]
            for member in components[b]:
                components[member] = components[a]
    component_ids = [
        min(
            (docs[index][0] for index in component if docs[index][0] is not None),
            default=None,
        )
        for component in components
    ]
    return [
        (doc_id, len(shingle_set), component_id)
        for (doc_id, _), shingle_set, component_id in zip(
            docs, shingle_sets, component_ids
        )
    ]


def flag_repeated_units(sequences: list, length: int) -> list[bytearray]:
    """Return a mask per sequence, flagging units covered by a window that occurs more than once in the corpus."""
    counts = Counter(window for units in sequences for window in windows(units, length))
    masks = [bytearray(len(units)) for units in sequences]
    for units, mask in zip(sequences, masks):
        for start, window in enumerate(windows(units, length)):
            if counts[window] > 1:
                mask[start : start + length] = b"\1" * length
    return masks


def without_repeated_words(docs, length: int) -> list[tuple]:
    """Return (id, word count, removed word count, remaining text) for each document."""
    tokenized_texts = [tuple(words_of(text)) for _, text in docs]
    return [
        (
            doc_id,
            len(words),
            sum(mask),
            " ".join(word for word, is_repeated in zip(words, mask) if not is_repeated),
        )
        for (doc_id, _), words, mask in zip(
            docs, tokenized_texts, flag_repeated_units(tokenized_texts, length)
        )
    ]


def without_repeated_bytes(docs, length: int) -> list[tuple]:
    """Return (id, byte count, removed byte count, removed span count, remaining bytes) for each document."""
    encoded_texts = [(text or "").encode() for _, text in docs]
    return [
        (
            doc_id,
            len(text),
            sum(mask),
            (b"\0" + mask).count(b"\0\1"),
            bytes(b for b, is_repeated in zip(text, mask) if not is_repeated),
        )
        for (doc_id, _), text, mask in zip(
            docs, encoded_texts, flag_repeated_units(encoded_texts, length)
        )
    ]


def contamination(docs, items, length: int) -> list[tuple]:
    """Return (id, word count, matched word positions, matched benchmark item ids) for each document."""

    def tokenize(text):
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for ngram in windows(words, min(length, len(words))) if words else ():
            item_ids_by_ngram[ngram].add(item_id)
    results = []
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in docs):
        hits = [
            (start, ngram)
            for n in set(map(len, item_ids_by_ngram))
            for start, ngram in enumerate(windows(words, n))
            if ngram in item_ids_by_ngram
        ]
        matched_ids = {
            str(item_id)
            for _, ngram in hits
            for item_id in item_ids_by_ngram[ngram]
            if item_id is not None
        }
        results.append(
            (
                doc_id,
                len(words),
                sorted({start + i for start, ngram in hits for i in range(len(ngram))}),
                sorted(matched_ids),
            )
        )
    return results


def seed_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn_check(digits):
        return (
            sum(digits[::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and passes_luhn_check(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (pii_type, *m.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_base_counts(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams; flag low quality."""
    words = tuple(words_of(text))
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    n_repeated_words = sum(flag_repeated_units([words], 3)[0])
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        n_repeated_words,
        len(words) < 50 or 100 * n_repeated_words > 50 * len(words),
    )
