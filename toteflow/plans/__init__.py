"""Batch jobs. Each reads from a ``Warehouse`` and atomically publishes its tables to a ``Store``.

Every job can be interrupted at any point and safely restarted.
"""
