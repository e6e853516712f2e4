"""Graph algorithms over many independent graphs, one per network or area.

Graph sizes are computed first. Each graph that is small enough is solved in a single task, which
takes one shuffle for the whole fleet. Larger graphs are solved exactly with iterative joins,
checkpointing each iteration to the shared directory.
"""
