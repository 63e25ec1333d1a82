"""The reporting standard as a tree of nodes, from which record schemas and expressions are generated."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from aidloom.functions.lists import NARRATIVE
from aidloom.kinds import RecordKind
from aidloom.runtime.limits import STANDARD_NODE_LIMIT


@dataclass(frozen=True)
class Node:
    """An element or attribute, named by its ``path`` from the record down, as in ``aid-activity/sector/@code``.

    ``legacy`` says how records in an old version supply it: ``all``, ``first``, ``merge``, ``reshape`` or not at all.
    """

    path: str
    seq: int = 0
    required: bool = False
    repeats: bool = False
    value_type: str | None = None
    legacy: str | None = None
    children: tuple[Node, ...] = ()

    @property
    def name(self) -> str:
        """The last path segment. Attribute names start with ``@``."""
        return self.path.rpartition("/")[2]

    @property
    def inner_path(self) -> str:
        """The path relative to the record element."""
        return self.path.partition("/")[2]

    @property
    def depth(self) -> int:
        """The nesting depth below the record element."""
        return self.path.count("/")

    @property
    def is_attribute(self) -> bool:
        """Whether this is an attribute rather than an element."""
        return self.name.startswith("@")

    @property
    def holds_text(self) -> bool:
        """Whether the element's direct text content is treated as a value."""
        return bool(self.value_type) or not self.children or self.name == NARRATIVE

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()

    def pruned(self, predicate: Callable[[Node], bool]) -> Node:
        """Return a copy that keeps only the descendants matching ``predicate`` and their ancestors."""
        subtrees = (child.pruned(predicate) for child in self.children)
        return replace(
            self,
            children=tuple(
                child for child in subtrees if child.children or predicate(child)
            ),
        )


class Standard:
    """The node trees of all record kinds. Nodes are deduplicated by path, keeping the first."""

    def __init__(self, nodes: Iterable[Node]):
        self._children: dict[str, dict[str, Node]] = defaultdict(dict)
        for node in nodes:
            self._children[node.path.rpartition("/")[0]].setdefault(node.path, node)

    @classmethod
    def read(cls, schema_nodes: DataFrame) -> Standard:
        """Build the trees from a table with one row per element or attribute."""
        nodes_df = schema_nodes.select(
            "node", "seq", "required", "repeats", "value_type", "legacy"
        )
        return cls(Node(*row) for row in STANDARD_NODE_LIMIT.collect(nodes_df))

    def nodes(self) -> list[Node]:
        """Return all nodes, in no particular order."""
        return [
            node for siblings in self._children.values() for node in siblings.values()
        ]

    def record(self, kind: RecordKind) -> Node:
        """Return the tree for a record kind."""
        return self.tree(Node(kind.record_tag))

    def tree(self, root: Node) -> Node:
        """Return a copy of ``root`` with all its descendants attached."""
        children = sorted(
            self._children.get(root.path, {}).values(),
            key=lambda node: (node.seq, node.path),
        )
        return replace(root, children=tuple(map(self.tree, children)))


def outline(record_tag: str, paths: Iterable[str], known: Iterable[Node] = ()) -> Node:
    """Build a record tree from the ``known`` nodes and record-relative ``paths``, for reading a subset of fields."""
    split_paths = ([record_tag, *path.split("/")] for path in paths)
    path_nodes = (
        Node("/".join(segments[:end]))
        for segments in split_paths
        for end in range(2, len(segments) + 1)
    )
    return Standard([*known, *path_nodes]).tree(Node(record_tag))
