"""Item-based collaborative filtering on co-occurrence counts.

In this package, *ratings* or *profiles* are rows ``(user_id, item_id, pref)``, unique per user and
item. The *model* is the co-occurrence matrix ``(item_id, other_id, n)``, where ``n`` is the number
of users who rated both items.
"""
