"""Business reports.

Unless a report states otherwise, events such as orders and payments are deduplicated to their last
exported row. Entities such as products and stores use their first row, matching the dimension tables.
"""
