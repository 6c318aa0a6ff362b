SELECT ${abbreviations} || ['court:ct', 'place:pl', 'circle:cir', 'north:n', 'west:w', 'unit:ste']
