"""Build a Merkle tree and all its witnesses (inclusion proofs) in one pass over the leaves."""

from dataclasses import dataclass
from hashlib import sha256


@dataclass(slots=True)
class Subtree:
    """A completed subtree and the digests of its left and right siblings seen so far."""

    digest: str
    first_leaf: int
    left: str
    right: str = ""


class MerkleTreeBuilder:
    """Build a Merkle tree from ordered leaves, keeping one open sibling group per level.

    A subtree added to a group stores the existing members' digests in ``left`` and appends its own
    digest to their ``right``. A leaf's witness lists the subtrees that contain it, as indices into
    ``subtrees``. Witnesses therefore grow with the tree, and no second traversal is needed.
    """

    def __init__(self, arity: int):
        self.arity = arity
        self.subtrees: list[Subtree] = []
        self.witnesses: list[list[int]] = []
        self._open_runs: dict[int, list[Subtree]] = {}

    def append(self, digest: str) -> None:
        """Add the next leaf, which may itself be the root of an aligned block."""
        self.witnesses.append([])
        self._join(0, digest, len(self.witnesses) - 1)

    def finish(self, height: int) -> str:
        """Close all sibling groups below ``height``, even partial ones, and return the root."""
        for level in range(height):
            if level in self._open_runs:
                self._close(level)
        (root,) = self._open_runs.pop(height)
        self.witnesses = [witness[:height] for witness in self.witnesses]
        return root.digest

    def _join(self, level: int, digest: str, first_leaf: int) -> None:
        siblings = self._open_runs.setdefault(level, [])
        for sibling in siblings:
            sibling.right += digest
        for witness in self.witnesses[first_leaf:]:
            witness.append(len(self.subtrees))
        siblings.append(
            Subtree(digest, first_leaf, "".join(sibling.digest for sibling in siblings))
        )
        self.subtrees.append(siblings[-1])
        if len(siblings) == self.arity:
            self._close(level)

    def _close(self, level: int) -> None:
        first_child = self._open_runs.pop(level)[0]
        parent_digest = sha256(
            (first_child.digest + first_child.right).encode()
        ).hexdigest()
        self._join(level + 1, parent_digest, first_child.first_leaf)
