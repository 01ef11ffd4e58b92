"""Column expressions. Apart from the ``json_text`` UDFs, all run natively in the JVM."""
