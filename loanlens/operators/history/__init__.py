"""Analyses of the servicing feed, which reports each loan monthly and may contain duplicates and corrections.

All start from ``deduplicate_reports``, which deduplicates hot loan ids before the shuffle. This keeps the per-loan
window partitions small.
"""
