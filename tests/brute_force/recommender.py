"""Reference recommender that scores every query against every item."""

import math
from collections import Counter, defaultdict
from functools import cache

from tests.brute_force import annotations
from vitrine.vocabulary import BOTTOM_CATEGORIES, CATEGORIES_BY_SHELF, TOP_CATEGORIES

CATEGORIES = {"top": TOP_CATEGORIES, "bottom": BOTTOM_CATEGORIES}
CATEGORY_LIMITS = {"top": 6, "bottom": 5}


def items(data):
    return [
        row
        for row in data.rows("garment_catalog")
        if not {None, "", "-1"} & set(row.values())
    ]


def annotated(data):
    return {row["file_id"] for row in data.rows("garment_annotations")}


def outfit_posts(data):
    return [
        (post["post_id"], post["form"] or {})
        for post in data.rows("form_posts")
        if post["route"] == "outfit"
    ]


def segment(form):
    return "female" if form.get("gender") == "{gender=여성}" else "male"


def normalize_styles(text):
    styles = [style.strip(" ") for style in text.split(",")]
    return ",".join(
        "트레디셔널" if style == "트래디셔널" else style for style in styles if style
    )


def queries(data):
    for post_id, form in outfit_posts(data):
        for side in CATEGORIES:
            field = form.get(side) or ""
            style, _, rest = field[len("{style=") : -1].partition(", detail=")
            detail, _, rest = rest.partition(", category=")
            category, _, material = rest.partition(", texture=")
            if field.startswith("{style=") and field.endswith("}") and material:
                values = {
                    "style": normalize_styles(style),
                    "detail": detail,
                    "category": category,
                    "material": material,
                }
                yield {
                    "post_id": post_id,
                    "side": side,
                    "segment": segment(form),
                    **values,
                }


def short_tokens(row):
    return tuple(f"{row['style']} {row['material']}".split(" "))


def split_tokens(row):
    return (
        *filter(None, row["style"].replace(" ", "").split(",")),
        *row["material"].split(" "),
    )


def full_tokens(row):
    return tuple(f"{row['style']} {row['category']} {row['material']}".split(" "))


def fit_tfidf(documents):
    """Fit IDF weights on ``documents`` and return a function mapping tokens to an L2-normalized TF-IDF vector."""
    doc_freq = Counter(token for tokens in documents for token in set(tokens))

    @cache
    def vectorize(tokens):
        weights = {
            token: count * math.log((len(documents) + 1) / (doc_freq[token] + 1))
            for token, count in Counter(tokens).items()
        }
        norm = math.hypot(*weights.values())
        return {
            token: weight / norm if norm else 0.0 for token, weight in weights.items()
        }

    return vectorize


def cosine_similarity(left, right):
    return math.fsum(
        weight * right[token] for token, weight in left.items() if token in right
    )


def best(scored, k, max_per_category):
    """Rank ``(score, item)`` pairs and return the top ``k`` as ``(rank, item, score)``, capped per category."""
    category_counts, top_k = Counter(), []
    for score, item in sorted(
        scored, key=lambda pair: (-round(pair[0], 6), pair[1]["item_id"])
    ):
        category_counts[item["category"]] += 1
        if category_counts[item["category"]] <= max_per_category and len(top_k) < k:
            top_k.append((len(top_k) + 1, item, score))
    return top_k


def candidate_pool(query, catalog):
    """Return the number of tiers used and the candidate items, including duplicates."""

    def shares_style(item):
        return any(
            a and a == b
            for a, b in zip(item["style"].split(",")[:2], query["style"].split(","))
        )

    tiers = [
        lambda item: item["category"] in CATEGORIES[query["side"]],
        shares_style,
        lambda item: shares_style(item) or item["style_folder"] == "temp",
    ]
    tiers_used, candidates = 0, []
    while (
        tiers_used < 3
        and 1 + len(candidates) < {"top": 100, "bottom": 60}[query["side"]]
    ):
        candidates += [
            item
            for item in catalog
            if item["segment"] == query["segment"] and tiers[tiers_used](item)
        ]
        tiers_used += 1
    return tiers_used, candidates


def eligible_scores(data, tokens=short_tokens):
    """Yield each query with the ``(score, item)`` pairs of its eligible candidates."""
    catalog = items(data)
    annotated_ids = annotated(data)
    for query in queries(data):
        _, candidates = candidate_pool(query, catalog)
        vectorize = fit_tfidf([tokens(row) for row in (query, *candidates)])
        eligible = {
            item["item_id"]: item
            for item in candidates
            if item["category"] in CATEGORIES[query["side"]]
            and item["file_id"] in annotated_ids
        }
        query_vector = vectorize(tokens(query))
        yield query, [
            (cosine_similarity(query_vector, vectorize(tokens(item))), item)
            for item in eligible.values()
        ]


def recommendations(data, scores=eligible_scores):
    for query, scored in data.once(scores):
        for rank, item, score in best(scored, 10, CATEGORY_LIMITS[query["side"]]):
            fields = {name: item[name] for name in ("item_id", "file_id", "category")}
            yield {
                "post_id": query["post_id"],
                "side": query["side"],
                "rank": rank,
                **fields,
                "score": score,
            }


def nearest_items(data):
    catalog = items(data)
    vectorize = fit_tfidf([full_tokens(item) for item in catalog])
    vectors = [(vectorize(full_tokens(item)), item) for item in catalog]
    for query in queries(data):
        query_vector = vectorize(full_tokens(query))
        scored = [
            (cosine_similarity(query_vector, item_vector), item)
            for item_vector, item in vectors
            if item["segment"] == query["segment"]
        ]
        for rank, item, score in best(scored, 10, 6):
            yield dict(
                post_id=query["post_id"],
                side=query["side"],
                rank=rank,
                item_id=item["item_id"],
                category=item["category"],
                score=score,
            )


def one_per_category(data):
    catalog = [(item, full_tokens(item)) for item in items(data)]
    annotated_ids = annotated(data)
    for query in queries(data):
        query_terms, pool = (query["style"], query["category"], query["material"]), [
            query
        ]
        for match_rule in (all, any, any):
            if len(pool) < 30:
                pool += [
                    item
                    for item, tokens in catalog
                    if match_rule(a == b for a, b in zip(query_terms, tokens))
                ]
        vectorize = fit_tfidf([full_tokens(row) for row in pool[:25]])
        for shelf, categories in CATEGORIES_BY_SHELF.items():
            eligible = [
                item
                for item in pool[1:25]
                if item["file_id"] in annotated_ids and item["category"] in categories
            ]
            scored = [
                (
                    cosine_similarity(
                        vectorize(full_tokens(query)), vectorize(full_tokens(item))
                    ),
                    item,
                )
                for item in eligible
            ]
            for rank, item, score in best(scored, 5, 1):
                fields = {
                    "rank": rank,
                    "item_id": item["item_id"],
                    "category": item["category"],
                    "score": score,
                }
                yield {
                    "post_id": query["post_id"],
                    "side": query["side"],
                    "shelf": shelf,
                    **fields,
                }


def crops(data):
    usable_regions = {
        (region["file_id"], region["slot"])
        for region in data.once(annotations.regions)
        if region["verdict"] == "usable"
    }
    by_post = defaultdict(list)
    for row in data.once(recommendations):
        by_post[row["post_id"]].append(row)
    for post_id, rows in by_post.items():
        for file_id in {row["file_id"] for row in rows}:
            for side, slots in {
                "top": ("top", "outer"),
                "bottom": ("onepiece", "bottom"),
            }.items():
                slot = next(
                    (slot for slot in slots if (file_id, slot) in usable_regions), None
                )
                match = next(
                    (
                        row
                        for row in rows
                        if (row["file_id"], row["side"]) == (file_id, side)
                    ),
                    {},
                )
                if slot:
                    fields = {
                        "kept": bool(match),
                        "item_id": match.get("item_id"),
                        "rank": match.get("rank"),
                    }
                    yield {
                        "post_id": post_id,
                        "side": side,
                        "file_id": file_id,
                        "slot": slot,
                        **fields,
                    }


def selected_items(data):
    """Return the catalog items for crops flagged ``kept``, grouped by post and side and sorted by rank."""
    catalog = {item["item_id"]: item for item in items(data)}
    selected = defaultdict(list)
    for crop in sorted(
        (crop for crop in data.once(crops) if crop["kept"]),
        key=lambda crop: crop["rank"],
    ):
        selected[crop["post_id"], crop["side"]].append(catalog[crop["item_id"]])
    return selected


def outfits(data):
    selected = selected_items(data)
    for post_id, _ in outfit_posts(data):
        tops, bottoms = selected[post_id, "top"], selected[post_id, "bottom"]
        post_outfits = [
            ("top_only", top["file_id"], None) for top in tops if not bottoms
        ]
        post_outfits += [
            ("pair", top["file_id"], bottom["file_id"])
            for top in tops
            for bottom in bottoms
            if bottom["category"] != "드레스"
        ]
        post_outfits += [
            ("dress", None, bottom["file_id"])
            for bottom in bottoms
            if tops and bottom["category"] == "드레스"
        ]
        for outfit_no, (kind, top, bottom) in enumerate(post_outfits, 1):
            yield {
                "post_id": post_id,
                "outfit_no": outfit_no,
                "kind": kind,
                "top_file_id": top,
                "bottom_file_id": bottom,
            }
