"""Training-data operators: counting, deduplicating, screening, mixing and packing text.

Each module holds one operator with its own interface; ``reports`` holds the
jobs that apply them to the tables ``documents`` and ``embeddings``.
"""

from starlayer.session import ship_by_value

ship_by_value(__name__)
