"""Query plans of the three business areas, as DataFrame functions.

``loyalty``, ``delivery`` and ``subscriptions`` hold the queries; ``summaries``
joins them into one-row-per-entity tables; ``batch`` runs whole workloads and
writes every result; ``churn_model`` learns churn risk from plan histories.
``baskets``, ``customer_value`` and ``sales_watch`` add to the first area,
``delivery_accounts``, ``delivery_load``, ``delivery_promises``,
``delivery_times`` and ``demand_forecast`` to the second, ``billing`` and
``journeys`` to the third.
"""
