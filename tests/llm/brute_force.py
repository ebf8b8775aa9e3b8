"""Brute-force reference implementations of the corpus reports in plain Python."""

import hashlib
import re
import string
import struct
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

from tokenizers import Tokenizer

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def split_normalised_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(words: list[str], width: int) -> list[tuple]:
    return list(zip(*(words[start:] for start in range(width))))


def contamination(docs, items, width=10):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = split_normalised_words(text)
        for window in windows(words, min(width, len(words))):
            item_ids_by_window[window].add(item_id)
    window_sizes = set(map(len, item_ids_by_window))
    for doc_id, text in docs:
        words = split_normalised_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in window_sizes:
            for start, window in enumerate(windows(words, size)):
                if window in item_ids_by_window:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_window[window] - {None}
        digest = sha256(",".join(sorted(map(str, matched_item_ids))))
        yield doc_id, len(words), len(matched_positions), len(
            matched_item_ids
        ), digest, bool(matched_positions)


def detect_baseline_licenses(docs):
    phrases = {
        "mit": ("under", "the", "mit", "license"),
        "apache-2": ("apache", "license", "version", "2"),
        "cc-by-nc": ("cc", "by", "nc"),
    }
    for doc_id, text in docs:
        words = split_normalised_words(text)
        matches = [
            (start, label)
            for label, phrase in phrases.items()
            for start, window in enumerate(windows(words, len(phrase)))
            if window == phrase
        ]
        starts = [start for start, _ in matches]
        labels = {label for _, label in matches}
        first = min(starts, default=None)
        last = max(starts, default=None)
        yield doc_id, len(words), len(matches), first, last, ",".join(sorted(labels))


def match_url_rules(pages, rules):
    for page_id, url in pages:
        host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
        host, slash, path = host_and_path.partition("/")
        host, path = host.translate(_ASCII_LOWERCASE_TABLE), slash + path
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule.host}")]
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        best = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        yield page_id, host, path, best and best.host + best.path, best and best.verdict


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_card(value: str) -> bool:
    digits = _digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


_BASELINE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", _is_ip),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(_digits(value)) <= 15,
    ),
}


def detect_baseline_pii(docs):
    for doc_id, text in docs:
        spans = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in _BASELINE_PII_RULES.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        spans.sort(key=lambda span: span[1])
        counts = Counter(kind for kind, _, _ in spans)
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        yield doc_id, *(counts[kind] for kind in _BASELINE_PII_RULES), sha256(
            serialised_spans
        )


def build_archive_records(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, html in pages]
    min_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads, reverse=True)
    }
    for page_id, payload in payloads:
        is_revisit = len(payload) >= 100 and min_id_by_payload[payload] != page_id
        warc_fields = (
            ("revisit", min_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        yield page_id, len(payload), sha256(payload), *warc_fields


def compute_baseline_quality(docs):
    for doc_id, text in docs:
        words = split_on_whitespace(text)
        lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
        trigrams = windows(words, 3)
        counts = Counter(trigrams)
        starts = [
            start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
        ]
        repeated_positions = {start + offset for start in starts for offset in range(3)}
        yield (
            doc_id,
            len(words),
            sum(map(len, words)),
            len(re.findall("[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)),
            len(repeated_positions),
            len(words) < 50 or 2 * len(repeated_positions) > len(words),
        )


def without_repeats(docs, size=200):
    """Remove repeated byte windows, yielding (id, removed spans, remaining bytes) per document."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    window_counts = Counter(
        data[pos : pos + size]
        for _, data in encoded
        for pos in range(len(data) - size + 1)
    )
    for doc_id, data in encoded:
        spans = []
        for pos in range(len(data) - size + 1):
            if window_counts[data[pos : pos + size]] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= pos else pos
                spans.append((start, pos + size))
        bounds = [0, *(bound for span in spans for bound in span), len(data)]
        yield doc_id, spans, b"".join(
            data[a:b] for a, b in zip(bounds[::2], bounds[1::2])
        )


def build_shingle_sets(docs, width):
    shingle_sets = {}
    for doc_id, text in docs:
        words = split_on_whitespace((text or "").translate(_ASCII_LOWERCASE_TABLE))
        shingle_sets[doc_id] = {
            " ".join(window) for window in windows(words, min(width, len(words)))
        }
    return shingle_sets


def count_similar_docs(docs, width, threshold: Fraction):
    shingle_sets = build_shingle_sets(docs, width).values()
    return [
        sum(len(a & b) >= threshold * len(a | b) for b in shingle_sets) - 1 if a else 0
        for a in shingle_sets
    ]


def cluster_by_jaccard(docs, width, threshold: Fraction):
    shingle_sets = build_shingle_sets(docs, width)
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    component_ids = {}
    for root_id in sorted(shingle_sets):
        stack = [root_id]
        while stack:
            if (a := stack.pop()) not in component_ids:
                component_ids[a] = root_id
                overlaps = Counter(
                    b for shingle in shingle_sets[a] for b in inverted_index[shingle]
                )
                for b, overlap in overlaps.items():
                    if b not in component_ids and overlap >= threshold * (
                        len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
                    ):
                        stack.append(b)
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]


def tokenize_and_chunk(docs, tokenizer_file, capacity=1024, eos_token_id=2):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in docs:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            eos_token_id,
        ]
        for chunk_index, end in enumerate(
            range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        ):
            chunk = ids[max(end - capacity, 0) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            yield doc_id, chunk_index, end - len(chunk), len(chunk), checksum
