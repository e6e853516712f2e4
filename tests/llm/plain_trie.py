"""Reference implementation of the conversation prefix trie that enumerates every prefix."""

import hashlib
from collections import defaultdict


def reference_trie_nodes(chats: list[tuple[int, list[tuple[str, str]]]]) -> list[tuple]:
    members = defaultdict(list)
    subtree = defaultdict(list)
    for conv_id, messages in chats:
        for depth in range(len(messages) + 1):
            members[tuple(messages[:depth])].append((conv_id, len(messages)))
    for node in members:
        for depth in range(len(node) + 1):
            subtree[node[:depth]].append(node)

    def build_row(node: tuple) -> tuple:
        terminal_ids = sorted(
            conv_id for conv_id, depth in members[node] if depth == len(node)
        )
        return (
            min(members[node])[0],
            len(node),
            min(members[node[:-1]])[0] if node else None,
            len(members[node]),
            sum(len(subnode) == len(node) + 1 for subnode in subtree[node]),
            sum(len(subtree[subnode]) == 1 for subnode in subtree[node]),
            sum(
                (len(members[subnode]) - 1) * len(subnode[-1][1].encode())
                for subnode in subtree[node]
                if subnode
            ),
            hashlib.sha256(",".join(map(str, terminal_ids)).encode()).hexdigest(),
        )

    return [build_row(node) for node in members]
