"""SQL expression builders for vectors stored as numeric arrays."""


def total(vector: str) -> str:
    """Sum the elements of a vector."""
    return f"aggregate({vector}, 0D, (so_far, term) -> so_far + term)"


def squared_distance(left: str, right: str) -> str:
    """Compute the squared Euclidean distance."""
    return total(f"zip_with({left}, {right}, (l, r) -> (l - r) * (l - r))")


def divide_by_scalar(vector: str, divisor: str) -> str:
    """Divide each element by `divisor`, which is evaluated once rather than per element."""
    return f"zip_with({vector}, array_repeat({divisor}, size({vector})), (part, whole) -> part / whole)"


def normalize_by_sum(vector: str) -> str:
    """Scale the elements so that they sum to 1."""
    return divide_by_scalar(vector, total(vector))


def is_nonzero(vector: str) -> str:
    """Test whether any element is nonzero."""
    return f"(array_max({vector}) != 0 OR array_min({vector}) != 0)"


def weighted_vector_sum(vector: str, dimensions: int, weight: str = "1") -> str:
    """Compute the weighted sum of a group's vectors, which Spark partially aggregates before the shuffle."""
    return "array({})".format(
        ", ".join(f"sum(double({vector}[{i}]) * {weight})" for i in range(dimensions))
    )
