"""Column expressions.  Everything here builds a JVM-side ``Column`` so it
stays inside whole-stage code generation; nothing calls back into Python."""
