"""The relation catalogue and the fixed wording of answers."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The relation types inference accepts: network code name -> relation type id.
RELATIONS: dict[str, int] = {
    "r_syn": 5,
    "r_isa": 6,
    "r_anto": 7,
    "r_hypo": 8,
    "r_has_part": 9,
    "r_carac": 17,
    "r_holo": 10,
    "r_agent-1": 24,
    "r_instr-1": 25,
    "r_patient-1": 26,
    "r_lieu-1": 28,
}

R_SYN = 5
R_ISA = 6
R_ANTO = 7
R_HYPO = 8
R_HAS_PART = 9
R_HOLO = 10

# Inverse pairs of the taxonomy and of the part-whole relation.
INVERSES: dict[int, int] = {R_ISA: R_HYPO, R_HYPO: R_ISA, R_HAS_PART: R_HOLO, R_HOLO: R_HAS_PART}

# Inference modes and the relation followed on the first hop (None: the asked relation).
MODE_DEDUCTION = 1
MODE_INDUCTION = 2
MODE_TRANSITIVE = 3

# Answer sentences, in French as users of the network read them.
YES_PREFIX = "Oui c'est possible car "
NO_DEDUCTIVE = "Non, à priori il n'y a pas d'explication pour cela"
NO_TRANSITIVE = "Non à priori aucune relation à distance 2 trouvée"

# Answer statuses.
YES = "yes"
NO = "no"
INVALID_RELATION = "invalid_relation"
INVALID_MODE = "invalid_mode"
UNKNOWN_TERM = "unknown_term"
VALID = "valid"


def relation_id(relation: Column) -> Column:
    """Catalogue id of a relation name, compared exactly; NULL when not in the catalogue."""
    mapping = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in RELATIONS.items()))
    return F.try_element_at(mapping, relation).cast("int")


def catalogue_ids() -> list[int]:
    return sorted(RELATIONS.values())


def first_hop_relation(mode: Column, rel_id: Column) -> Column:
    """The relation followed from term A: r_isa, r_hypo, or the asked relation."""
    return (
        F.when(mode == MODE_DEDUCTION, F.lit(R_ISA))
        .when(mode == MODE_INDUCTION, F.lit(R_HYPO))
        .otherwise(rel_id)
        .cast("int")
    )


def first_hop_name(mode: Column, relation: Column) -> Column:
    return F.when(mode == MODE_DEDUCTION, F.lit("r_isa")).when(mode == MODE_INDUCTION, F.lit("r_hypo")).otherwise(relation)
