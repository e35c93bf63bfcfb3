"""Naive reference implementations of saved-tree operations, used to verify the library."""

import math
from itertools import combinations

from doorstep.sources.schemas import TABLE_SCHEMAS, to_ddl


def goes_left(node, row):
    value = row[node["input_column"]]
    if node["left_levels"] is not None:
        return ("Unknown" if value is None else value) in node["left_levels"]
    return node["null_left"] if value is None else value <= node["threshold"]


def expected_tree_prediction(nodes, row, known=None, node_index=0):
    """Return a tree's expected prediction given the ``known`` features (all by default).

    Splits on any other feature use the cover-weighted average of both children.
    """
    node = nodes[node_index]
    if node["feature"] is None:
        return node["leaf_value"]
    children = node["left_child"], node["right_child"]
    if known is None or node["feature"] in known:
        return expected_tree_prediction(
            nodes, row, known, children[not goes_left(node, row)]
        )
    return (
        sum(
            nodes[child]["cover"] * expected_tree_prediction(nodes, row, known, child)
            for child in children
        )
        / node["cover"]
    )


def predict(trees, row, known=None):
    return sum(
        tree["weight"] * expected_tree_prediction(tree["nodes"], row, known)
        for tree in trees
    )


def reference_shapley_values(trees, row):
    """Compute exact Shapley values by enumerating every subset of each tree's features."""
    shapley_values = {}
    for tree in trees:
        features = {node["feature"] for node in tree["nodes"]} - {None}
        for feature in features:
            for size in range(len(features)):
                weight = 1 / (len(features) * math.comb(len(features) - 1, size))
                for subset in combinations(features - {feature}, size):
                    marginal_contribution = predict(
                        [tree], row, {*subset, feature}
                    ) - predict([tree], row, subset)
                    shapley_values[feature] = (
                        shapley_values.get(feature, 0.0)
                        + weight * marginal_contribution
                    )
    return shapley_values


def group_nodes_by_level(nodes):
    """Yield the list of nodes at each depth of a tree, starting from the root."""
    level = [nodes[0]]
    while level:
        yield level
        split_nodes = [node for node in level if node["feature"] is not None]
        level = [
            nodes[node[side]]
            for node in split_nodes
            for side in ("left_child", "right_child")
        ]


def generate_random_tree(rng, depth, cover=1000):
    """Generate an unbalanced tree with repeated features, zero-cover leaves and shuffled nodes.

    The root stays at index 0.
    """
    split_fields = (
        "feature input_column threshold null_left left_levels left_child right_child"
    )
    nodes = []

    def build_subtree(depth, cover):
        node = dict.fromkeys([*split_fields.split(), "cover", "gain", "leaf_value"])
        node_index = len(nodes)
        nodes.append(node)
        node["cover"] = cover
        if depth <= 0 or cover == 0:
            node["leaf_value"] = rng.uniform(-20, 20)
            return node_index
        if rng.random() < 0.6:
            column = rng.choice(
                ["distance_km", "preparation_time_min", "courier_experience_yrs"]
            )
            node |= {
                "threshold": float(rng.randint(1, 14)),
                "null_left": rng.random() < 0.5,
            }
            node |= {"feature": column, "input_column": column}
        else:
            weather_levels = ["Clear", "Rainy", "Unknown", "", "Clear,Rainy"]
            left_levels = rng.sample(weather_levels, rng.randint(0, 2))
            feature = (
                f"weather_{left_levels[0]}" if len(left_levels) == 1 else "weather"
            )
            node |= {
                "feature": feature,
                "input_column": "weather",
                "left_levels": left_levels,
            }
        left_cover = rng.choice([0, *rng.choices(range(cover + 1), k=6)])
        node["gain"] = rng.uniform(0, 100)
        node["left_child"] = build_subtree(depth - rng.choice([1, 2, 4]), left_cover)
        node["right_child"] = build_subtree(depth - 1, cover - left_cover)
        return node_index

    build_subtree(depth, cover)
    permutation = [0, *rng.sample(range(1, len(nodes)), len(nodes) - 1)]
    for node in nodes:
        if node["feature"] is not None:
            node |= {
                side: permutation.index(node[side])
                for side in ("left_child", "right_child")
            }
    return [nodes[node_index] for node_index in permutation]


def create_model_trees_df(spark, trees):
    rows = [{"tree_id": tree_id} | tree for tree_id, tree in enumerate(trees)]
    return spark.createDataFrame(rows, to_ddl(TABLE_SCHEMAS["model_trees"]))
