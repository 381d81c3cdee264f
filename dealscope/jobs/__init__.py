"""Batch jobs that write to a store. Each can be interrupted at any point and safely rerun.

Jobs that accept a ``run_id`` tag their writes with it and skip any writes already committed by that run.
"""
