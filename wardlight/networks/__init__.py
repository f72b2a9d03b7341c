"""Graph analyses of patients and doctors.

Members of a group are linked through one representative or in time order, never pairwise, so the cost of a
crowded room or a widely shared insurance card is linear in its row count. Iterative algorithms materialize
every pass to the shared scratch directory.
"""
