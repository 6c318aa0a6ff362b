SELECT ${legal_forms} || ['pllc', 'group', 'enterprises']
