"""Shared column expressions. All use Spark built-ins and work with or without ANSI mode."""
