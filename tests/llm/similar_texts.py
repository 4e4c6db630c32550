"""Synthetic near-duplicate texts and a brute-force, all-pairs reference for clustering them."""

from itertools import combinations
from random import Random

from tests.llm.samples import generate_words


def cluster_by_brute_force(texts, shingle_size, min_jaccard_percent):
    def build_shingles(words):
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = [build_shingles(text.encode().lower().split()) for text in texts]
    components, degrees = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= min_jaccard_percent * len(left | right):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            min_label, max_label = sorted((components[i], components[j]))
            components = [
                min_label if component == max_label else component
                for component in components
            ]
    return dict(
        enumerate(zip(map(len, shingle_sets), components, degrees, strict=True))
    )


def generate_corpus():
    """Generate texts with incrementally edited variants, exact duplicates, shared boilerplate and filled-in templates."""
    rng = Random(4)
    boilerplate, texts = generate_words(rng, 30), []
    for _ in range(25):
        variants = [
            generate_words(rng, rng.choice([2, 6, 20, 80, 150]))
            + boilerplate * rng.randint(0, 1)
        ]
        for _ in range(rng.choice([1, 4, 30])):
            words = rng.choice(variants)
            position = rng.randint(0, len(words))
            variants.append(
                words[:position]
                + generate_words(rng, rng.randint(0, 2))
                + words[position + rng.randint(0, 2) :]
            )
        texts += map(" ".join, variants)
    texts += [
        " ".join(boilerplate + generate_words(rng, n_extra_words))
        for n_extra_words in range(8)
        for _ in range(3)
    ]
    rng.shuffle(texts)
    return texts


def generate_near_duplicates(edit_counts):
    """Generate one copy of a 300-word text per entry in ``edit_counts``, replacing that many words."""
    rng = Random(9)
    original = generate_words(rng, 300)
    edit_positions = (set(rng.sample(range(300), count)) for count in edit_counts)
    return [
        " ".join("other" if i in positions else word for i, word in enumerate(original))
        for positions in edit_positions
    ]
