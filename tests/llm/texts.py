"""Helpers for generating synthetic text and comparing rows."""


def generate_text(rng, num_words, vocabulary=5000):
    """Return a string of ``num_words`` random synthetic words."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(rng, text, num_replacements):
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced by new ones."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def normalise_row_order(rows):
    """Convert arbitrarily nested rows to tuples and sort them for order-insensitive comparison."""

    def normalise_value(value):
        if isinstance(value, list | tuple):
            return tuple(map(normalise_value, value))
        return bytes(value) if isinstance(value, bytearray) else value

    return sorted(
        map(normalise_value, rows.collect() if hasattr(rows, "collect") else rows),
        key=repr,
    )
