"""Client intake for an estate-planning office: lead cleaning, rule-based triage and review.

A *lead* is a row of the intake sheet, keyed by ``row_number``. An *item* is one snapshot of such a row. Items
come from the *feed*, which polls for new rows, and from *sweeps*, which read the whole sheet on a schedule.
"""
