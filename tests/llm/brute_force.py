"""Answers found by comparing every pair, for small inputs."""


def components(values, near):
    """Smallest id reachable for each id of ``values``, comparing every pair."""
    component = {i: i for i in values}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    ids = sorted(values)
    for x in ids:
        for y in ids:
            if x < y and near(values[x], values[y]):
                a, b = sorted((root(x), root(y)))
                component[b] = a
    return {i: root(i) for i in ids}
