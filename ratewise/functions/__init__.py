"""Column expressions shared by the jobs."""

from ratewise.functions.actions import ACTION_SCORES, action_group, action_score
from ratewise.functions.hashing import key, md5_int, sixteenth_weight, unit_uniform
from ratewise.functions.vectors import add, clip, dot, or_zeros, scale, sq_norm, sum_arrays, zeros

__all__ = [
    "ACTION_SCORES",
    "action_group",
    "action_score",
    "add",
    "clip",
    "dot",
    "key",
    "md5_int",
    "or_zeros",
    "scale",
    "sixteenth_weight",
    "sq_norm",
    "sum_arrays",
    "unit_uniform",
    "zeros",
]
