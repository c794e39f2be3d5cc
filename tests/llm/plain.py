"""Single-machine reference implementations used to verify the operators."""

import re
import string
from collections import Counter
from functools import cache, reduce
from itertools import combinations, pairwise

import regex
import tiktoken
from xxhash import xxh32_intdigest, xxh64_intdigest

from stockwright.llm import toxicity_features
from stockwright.llm.pre_tokens import PRE_TOKEN_PATTERN


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_winnow(text, k, window_size):
    words = regex.findall(
        r"\p{Han}|\p{So}|(?:(?!\p{Han})[\p{L}\p{M}\p{N}])+", (text or "").lower()
    )
    words = words or re.findall(r"\S", text or "", re.ASCII)
    word_hashes = [xxh64_intdigest(word.encode(), 42) for word in words]
    kgrams = (
        [word_hashes[i : i + k] for i in range(max(len(word_hashes) - k + 1, 1))]
        if word_hashes
        else []
    )
    unsigned_hashes = [
        reduce(lambda acc, h: (acc << 1 | acc >> 63) % 2**64 ^ h, kgram)
        for kgram in kgrams
    ]
    hashes = [h - 2**64 * (h >> 63) for h in unsigned_hashes]
    windows = (
        [
            range(len(hashes))[i : i + window_size]
            for i in range(max(len(hashes) - window_size + 1, 1))
        ]
        if hashes
        else []
    )
    return sorted(
        {
            (i, hashes[i])
            for window in windows
            for i in [min(window, key=lambda p: (hashes[p], -p))]
        }
    )


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def find_hamming_pairs(fingerprints, max_distance=4):
    return [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def build_tiktoken_encoder(tokenizer):
    ranks = tokenizer.ranks.value
    return tiktoken.Encoding(
        "test",
        pat_str=PRE_TOKEN_PATTERN.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def reference_match_url_rule(url, rules):
    """Return a URL's host and path, plus the name and verdict of the longest matching (verdict, host, path) rule."""
    host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = host.encode().lower().decode(), slash + rest
    matches = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for verdict, rule_host, prefix in rules
        if f".{host}".endswith(f".{(domain := rule_host.encode().lower().decode())}")
        and path.startswith(prefix)
    ]
    return host, path, *max(matches, default=(None, None))[-2:]


def reference_mixing_targets(sizes, weights, max_repeats):
    """Allocate the sum of ``sizes`` by weight, redistributing any excess over a source's cap."""
    capped = set()
    while True:
        remaining = sum(sizes) - sum(max_repeats * sizes[i] for i in capped)
        per_weight = remaining / sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        targets = [
            max_repeats * sizes[i] if i in capped else weight * per_weight
            for i, weight in enumerate(weights)
        ]
        if not (
            over_cap := {
                i for i, target in enumerate(targets) if target > max_repeats * sizes[i]
            }
        ):
            return targets
        capped |= over_cap


def reference_toxicity_features(text, term_scores):
    """Compute a subset of a text's dense features word by word, given the score of each learned term."""
    tokens, lexicon = text.split(), toxicity_features
    stripped = [token.lower().strip(lexicon.EDGE_PUNCTUATION) for token in tokens]
    deobfuscation_table = str.maketrans(
        dict.fromkeys(string.punctuation) | lexicon.LOOK_ALIKES
    )
    normalized = [
        word.translate(deobfuscation_table) if any(map(str.isalpha, word)) else ""
        for word in stripped
    ]
    scores = [
        max(term_scores.get(word, 0), term_scores.get(f"{word[:5]}*", 0))
        for word in normalized
    ]
    abuse_flags = [
        score >= 0.6 or word in lexicon.INSULTS
        for word, score in zip(normalized, scores)
    ]
    second_person_positions = [
        i for i, word in enumerate(normalized) if word in lexicon.SECOND_PERSON
    ]
    nearby_positions = {
        i + offset for i in second_person_positions for offset in range(-4, 5) if offset
    }
    counts = {
        "word_density_0.4": sum(term_scores.get(word, 0) >= 0.4 for word in normalized),
        "abuse_density": sum(abuse_flags),
        "second_person": len(second_person_positions),
        "abuse_near_second_person": sum(
            is_abusive
            for i, is_abusive in enumerate(abuse_flags)
            if i in nearby_positions
        ),
        "capitals": sum(
            token.isupper() and len(word) > 1 for token, word in zip(tokens, stripped)
        ),
        "exclamations": text.count("!"),
        "punctuation": sum(map(len, tokens)) - sum(map(len, stripped)),
        "obfuscation": sum(
            map(bool, map(regex.compile(lexicon.OBFUSCATED).search, stripped))
        ),
    }
    return {name: count / max(len(tokens), 1) for name, count in counts.items()}


@cache
def _shape_hash(form):
    for pattern, replacement in (
        (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
        (r"\p{Lu}+", "A"),
        (r"\p{N}+", "0"),
    ):
        form = regex.sub(pattern, replacement, form)
    return xxh32_intdigest(form.encode(), 1)


def reference_latent_score(text, weights):
    """Return the weighted sum of a text's hashed word, word shape and shape bigram features."""
    tokens = text.split()
    hashes = [
        xxh32_intdigest(token.lower().strip(".,;:").encode(), 2) for token in tokens
    ] + [*map(_shape_hash, tokens)]
    hashes += [
        _shape_hash(a) * 8191 + _shape_hash(b) * 127 + (a == b)
        for a, b in pairwise(tokens)
    ]
    counts = Counter(value % len(weights) for value in hashes)
    return sum(
        weights[bucket] * (count / len(tokens)) ** 0.5
        for bucket, count in counts.items()
    )
