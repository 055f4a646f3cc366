"""Blockchain transactions: normalized tables, wallets, script disassembly and the spending graph.

A *leg* is one input or output of a transaction.
"""
