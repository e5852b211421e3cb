"""Pure-Python reference implementations of the operators. Rows are (id, text, ...) tuples."""

import hashlib
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, cycle


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def ngrams(tokens, ngram_size):
    return [
        tuple(tokens[i : i + ngram_size]) for i in range(len(tokens) - ngram_size + 1)
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def compute_source_targets(rows, weights, share, max_epochs):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    source_weights = dict(zip(sources, cycle(weights)))
    capped = {}
    while True:
        remaining_budget = share * sizes.total() - sum(capped.values())
        uncapped = [source for source in sources if source not in capped]
        targets = {
            s: remaining_budget
            * source_weights[s]
            / sum(source_weights[u] for u in uncapped)
            for s in uncapped
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if targets[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def get_url_verdict(url, rules, default="allow"):
    after_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", after_scheme)[0]
    host, path = lower(host), re.split("[?#]", after_scheme[len(host) :])[0]
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *(max(matching_rules)[2:] if matching_rules else (None, default))


def find_phrase_matches(text, phrase, slop):
    tokens = terms(text)
    for start in (i for i, token in enumerate(tokens) if token == phrase[0]):
        window = iter(enumerate(tokens[start : start + len(phrase) + slop], start + 1))
        ends = [
            next((end for end, token in window if token == term), None)
            for term in phrase
        ]
        if None not in ends:
            yield start, ends[-1]


def find_contamination(rows, items, ngram_size=13):
    item_ids_by_ngram = {}
    for item_id, text in items:
        tokens = terms(text)
        for ngram in ngrams(tokens, min(ngram_size, len(tokens))) if tokens else []:
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text, *_ in rows:
        tokens = terms(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(ngrams(tokens, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(tokens)
        yield doc_id, len(tokens), len(matched_positions), tuple(
            sorted(matched_ids)
        ), is_contaminated


def shingles(text, shingle_size):
    tokens = words(lower(text))
    return frozenset(ngrams(tokens, min(shingle_size, len(tokens))) if tokens else [])


def cluster_near_duplicates(rows, shingle_size, threshold):
    """Return (id, shingle count, component, class, degree) per document, and edges between classes.

    Documents with the same non-empty shingle set form one equivalence class.
    """
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text, *_ in rows}
    min_id_by_set = {
        shingle_sets[doc_id]: doc_id
        for doc_id in sorted(shingle_sets, reverse=True)
        if shingle_sets[doc_id]
    }
    class_ids = {
        doc_id: min_id_by_set.get(shingle_set, doc_id)
        for doc_id, shingle_set in shingle_sets.items()
    }
    class_sizes = Counter(class_ids.values())
    min_similarity = Fraction(str(threshold))
    edges = []
    roots, neighbor_counts = {class_id: class_id for class_id in class_sizes}, Counter()
    for a, b in combinations(sorted(min_id_by_set.values()), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= min_similarity * (
            union_size := len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            edges.append((a, b, overlap, union_size))
            neighbor_counts.update({a: class_sizes[b], b: class_sizes[a]})
            min_root, max_root = sorted((roots[a], roots[b]))
            roots = {
                class_id: min_root if root == max_root else root
                for class_id, root in roots.items()
            }
    groups = [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            roots[class_id],
            class_id,
            class_sizes[class_id] - 1 + neighbor_counts[class_id],
        )
        for doc_id, class_id in class_ids.items()
    ]
    return groups, edges


def compute_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    doc_ngrams = ngrams(tokens, 5)
    ngram_counts = Counter(doc_ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(doc_ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated_positions),
        len(tokens) < 10 or 5 * len(repeated_positions) > len(tokens),
    )


def remove_repeated_spans(rows, ngram_size):
    """Yield (id, word count, removed positions, deduplicated text) for each document."""
    seen = set()
    for doc_id, text, *_ in sorted(rows):
        tokens = words(text)
        doc_ngrams = ngrams(tokens, ngram_size)
        removed_positions = {
            i + offset
            for i, ngram in enumerate(doc_ngrams)
            if ngram in seen
            for offset in range(ngram_size)
        }
        seen.update(doc_ngrams)
        deduped_text = " ".join(
            token for i, token in enumerate(tokens) if i not in removed_positions
        )
        yield doc_id, len(tokens), frozenset(removed_positions), deduped_text


def find_base_secrets(text):
    keyword_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern = (
        rf"""(?ai){keyword_pattern}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = {"assign": (assignment_pattern, 2, 6), "access": ("AKIA[A-Z0-9]+", 0, 20)}
    rules["hex"] = ("[0-9a-f]+", 0, 24)
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(rules.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]
