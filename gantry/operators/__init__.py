"""Table operators: hierarchy expansion, graph walks, version reduction, sized broadcasts."""
